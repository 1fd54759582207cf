"""Linear-time HTML tokenizer.

The standard library parser takes minutes on a page with thousands of unterminated tags. Like a browser, this
tokenizer extends an unterminated tag, comment or script to the end of the input, which avoids rescanning.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<slash>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_ENDS = {
    name: re.compile(rf"(?i)</{name}\b|\Z")
    for name in ["script", "style", "textarea", "title"]
}
_LONG_NUMBER = re.compile("&#([0-9]{9,})")


class Tag(NamedTuple):
    name: str
    is_end: bool
    attributes: dict[str, str]


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield tags (names lowercased) and decoded text in order, skipping comments, declarations and script content."""
    pos = int(html.startswith("\ufeff"))
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield _decode_entities(html[pos : match.start()])
        pos = match.end()
        slash, name, raw_attrs = match.groups("")
        if not (name := name.lower()):
            continue
        attrs = _ATTRIBUTE.findall(raw_attrs)
        yield Tag(
            name, bool(slash), {key.lower(): value.strip("\"'") for key, value in attrs}
        )
        if raw_attrs.endswith("/") and not (attrs and attrs[-1][1].endswith("/")):
            yield Tag(name, True, {})
        elif name in _RAW_TEXT_ENDS and not slash:
            pos = _RAW_TEXT_ENDS[name].search(html, pos).start()
    yield _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits. Truncate to eight, still outside the Unicode range.
    return unescape(
        _LONG_NUMBER.sub(lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), text)
    )
