"""Synthetic training pages with known main text, for use when no hand-labelled pages are available.

Pages are assembled from common site components in three markup styles: semantic HTML, divs with descriptive class
names, and plain divs. Only the page structure matters, so every word is a placeholder.
"""

from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PAGE_COUNT = 750

# Maps each page component to its semantic HTML element and the class name used when it is rendered as a div.
PART_MARKUP = {
    "masthead": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "sidebar": ("aside", "sidebar"),
    "signup": ("form", "newsletter"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
    "main": ("main", "content"),
    "article": ("article", "post"),
    "headline": ("header", "post-header"),
}
STYLES = ("semantic", "classes", "bare")


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = PAGE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``html`` and ``main_text``, deterministically for a given seed."""
    rng = Random(seed)
    pages = [_PageBuilder(rng, STYLES[i % len(STYLES)]) for i in range(num_pages)]
    table = pa.table(
        {
            "html": [page.html for page in pages],
            "main_text": ["\n".join(page.lines) for page in pages],
        }
    )
    return spark.createDataFrame(table)


class _PageBuilder:
    def __init__(self, rng: Random, style: str):
        self._random, self._style = rng, style
        # Comments and paragraphs share a maximum length so the model cannot separate them by length alone.
        self._longest_prose = rng.choice([40, 120, 400])
        self._has_title = rng.random() < 0.85
        self.lines: list[str] = []
        noise_rate = rng.choice([0.1, 0.5, 0.8])
        prefix = self._some(
            noise_rate,
            self._masthead,
            self._menu,
            self._notice,
            self._advert,
            self._sidebar,
        )
        content = self._article() + self._some(
            noise_rate, self._comments, self._advert, self._signup
        )
        suffix = self._some(
            noise_rate,
            self._thread,
            self._teaser,
            self._sidebar,
            self._menu,
            self._notice,
            self._footer,
        )
        self.html = f"<html><body>{prefix}{self._random.choice([content, self._part('main', content)])}{suffix}</body>"

    def _article(self) -> str:
        title = self._heading("h1") if self._has_title else ""
        if title and self._style != "bare" and self._random.random() < 0.3:
            title = self._part("headline", f"{title}<div>{self._filler(2, 8)}</div>")
        elif title and self._style != "bare":
            title += self._some(0.15, self._menu, self._advert)
        weights = {
            self._paragraph: 10,
            self._short_paragraph: 3,
            self._linking_paragraph: 2,
            self._subheading: 2,
        }
        weights |= {
            self._list: 1,
            self._section: 1,
            self._menu if self._style == "bare" else self._advert: 1,
        }
        builders = self._random.choices(
            list(weights), weights.values(), k=self._random.choice([0, 1, 3, 6, 10, 16])
        )
        build_intro = (
            self._paragraph
            if self._style == "bare" or builders
            else self._short_paragraph
        )
        fragments = [build() for build in [build_intro, *builders]]
        wrap_rate = self._random.choice([0, 0, 0.3, 1])
        fragments = [
            title,
            *(
                f"<div>{html}</div>" if self._random.random() < wrap_rate else html
                for html in fragments
            ),
        ]
        if self._random.random() < 0.2:
            fragments = [
                html.replace("<p>", "<div>").replace("</p>", "</div>")
                for html in fragments
            ]
        fragments.append(self._some(0.3, self._further_reading))
        if self._random.random() < 0.15:
            return self._title_apart(fragments)
        if self._style == "bare":
            return self._part(
                "article", "".join(fragments) + self._some(0.4, self._comments)
            )
        fragments.append(self._some(0.2, self._comments, self._footer, self._menu))
        split_at = (
            self._random.choice([0, 0, 1, len(fragments) // 2])
            if self._style == "classes"
            else 0
        )
        name = self._random.choice(["article", "article", "main"])
        return self._part(name, "".join(fragments[:split_at])) + self._part(
            name, "".join(fragments[split_at:])
        )

    def _title_apart(self, fragments: list[str]) -> str:
        """Render the title before the article container, optionally wrapping both in a div."""
        html = fragments[0] + self._part("article", "".join(fragments[1:]))
        return self._random.choice([html, f"<div>{html}</div>"])

    def _paragraph(self) -> str:
        return f"<p>{self._line(10, self._longest_prose)}</p>"

    def _short_paragraph(self) -> str:
        return f"<p>{self._line(1, 9)}</p>"

    def _linking_paragraph(self) -> str:
        words = self._line(4, 40).split()
        link_length = self._random.randint(1, len(words) * 2 // 3)
        return f"<p><a href=/>{' '.join(words[:link_length])}</a> {' '.join(words[link_length:])}</p>"

    def _subheading(self) -> str:
        return (
            self._heading("h2")
            + self._random.choice([self._paragraph, self._linking_paragraph])()
        )

    def _section(self) -> str:
        return f"<div>{self._subheading()}{self._some(0.5, self._paragraph, self._list)}</div>"

    def _heading(self, tag: str) -> str:
        text = self._line(1, 12)
        return (
            f"<{tag}><a href=/>{text}</a></{tag}>"
            if self._random.random() < 0.2
            else f"<{tag}>{text}</{tag}>"
        )

    def _list(self) -> str:
        return f"<ul>{''.join(f'<li>{self._line(1, 15)}' for _ in range(self._random.randint(2, 5)))}</ul>"

    def _masthead(self) -> str:
        logo = self._random.choice(
            ["<div><a href=/>{}</a></div>", "<h1><a href=/>{}</a></h1>", "<h1>{}</h1>"]
        )
        return self._part(
            "masthead", f"{logo.format(self._filler(1, 3))}<p>{self._filler(2, 10)}</p>"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(3), unmarked=0.3)

    def _further_reading(self) -> str:
        return f"<h3>{self._filler(1, 4)}</h3>{self._links(10)}<br>"

    def _teaser(self) -> str:
        return f"<article><h3><a href=/>{self._filler(2, 8)}</a></h3><p>{self._filler(5, 60)}</p></article>"

    def _notice(self) -> str:
        text = (
            f"{self._filler(6, 40)} {self._random.choice(['', '<a href=/>other</a>'])}"
        )
        return self._part(
            "notice", self._random.choice([text, f"<p>{text}</p>"]), unmarked=0.3
        )

    def _advert(self) -> str:
        text = self._filler(2, 25)
        return self._part(
            "advert",
            self._random.choice([text, f"<p>{text}</p>", f"<a href=/>{text}</a>"]),
        )

    def _sidebar(self) -> str:
        about = self._random.choice(["", f"<p>{self._filler(8, 50)}</p>"])
        return self._part(
            "sidebar",
            f"<h3>{self._filler(1, 3)}</h3>{about}{self._links(10)}",
            unmarked=0.3,
        )

    def _signup(self) -> str:
        return self._part(
            "signup",
            f"<p>{self._filler(4, 20)}</p><label>{self._filler(1, 3)}</label><input>",
        )

    def _comments(self) -> str:
        comments = [
            f"<div><div><a href=/>other</a> {self._filler(1, 4)}</div>"
            f"<p>{self._filler(3, self._longest_prose)}</p></div>"
            for _ in range(self._random.randint(1, 4))
        ]
        return self._part(
            "comments", f"<h3>{self._filler(1, 3)}</h3>{''.join(comments)}"
        )

    def _thread(self) -> str:
        """Render comments identifiable only by position: after a titled article and outside the main container."""
        templates = [
            "<article><p>{1}</p></article>",
            "<li><cite>{0}</cite><p>{1}</p></li>",
            "<p>{1}</p>",
        ]
        template = self._random.choice(templates)
        count = self._random.randint(1, 4)
        comments = [
            template.format(self._filler(1, 3), self._filler(3, self._longest_prose))
            for _ in range(count)
        ]
        return (
            f"<div><h3>{self._filler(1, 3)}</h3>{''.join(comments)}</div>"
            if self._has_title
            else ""
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            f"{self._random.choice(['', self._links(2)])}<p>{self._filler(3, 25)}</p>",
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=/>{self._filler(1, max_words)}</a>"
            for _ in range(self._random.randint(3, 6))
        ]
        return self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " ".join(links)]
        )

    def _part(self, name: str, content: str, unmarked: float = 0) -> str:
        element, class_name = PART_MARKUP[name]
        if self._style == "bare" or self._random.random() < unmarked:
            return f"<div>{content}</div>"
        if self._style == "classes":
            return f'<div class="{class_name}">{content}</div>'
        return f"<{element}>{content}</{element.split()[0]}>"

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build() for build in builders if self._random.random() < probability
        )

    def _line(self, min_words: int, max_words: int) -> str:
        self.lines.append(
            " ".join(["main"] * self._random.randint(min_words, max_words))
        )
        return self.lines[-1]

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join(["other"] * self._random.randint(min_words, max_words))
