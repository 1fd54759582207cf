"""Cleaning rules for the raw product columns."""

import re
import string
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.session import built_once

FoldMap = Mapping[str, str]

# Accented Vietnamese letters, keyed by the ASCII letter they fold to.
ACCENTED_LETTERS = {
    "a": "áàảãạăắằẳẵặâấầẩẫậ",
    "e": "éèẻẽẹêếềểễệ",
    "i": "íìỉĩị",
    "o": "óòỏõọôốồổỗộơớờởỡợ",
    "u": "úùủũụưứừửữự",
    "y": "ýỳỷỹỵ",
    "d": "đ",
}
ACCENT_FOLD_MAP: FoldMap = {
    letter: base for base, letters in ACCENTED_LETTERS.items() for letter in letters
}

# The twelve letters that the misaligned legacy accent map folds incorrectly; "" deletes the letter.
LEGACY_FOLD_OVERRIDES: FoldMap = {
    "ệ": "i",
    "ị": "o",
    "ở": "u",
    "ỡ": "u",
    "ợ": "u",
    "ử": "y",
    "ữ": "y",
    "ự": "y",
    "ỷ": "d",
    "ỹ": "",
    "ỵ": "",
    "đ": "",
}
LEGACY_FOLD_MAP: FoldMap = {**ACCENT_FOLD_MAP, **LEGACY_FOLD_OVERRIDES}

# Nutrition grades, from best to worst.
GRADES = ("A", "B", "C", "D", "E")
GOOD_GRADES = GRADES[:2]
POOR_GRADES = GRADES[3:]


def fold_accents(text: Column, fold_map: FoldMap) -> Column:
    """Replace each letter in ``fold_map``, or delete it if its replacement is empty."""
    deletions_last = sorted(fold_map, key=lambda letter: not fold_map[letter])
    return F.translate(
        text,
        "".join(deletions_last),
        "".join(fold_map[letter] for letter in deletions_last),
    )


def char_class(characters: Iterable[str]) -> str:
    """Build a regex character class that lists each character explicitly.

    Java matches such a class with one table lookup. A class that combines ranges or ``\\s`` becomes a chain
    of calls per character and is more than ten times slower.
    """
    return f"[{re.escape(''.join(characters))}]"


def negated_char_class(characters: Iterable[str]) -> str:
    """Build the negated form of ``char_class``."""
    return f"[^{re.escape(''.join(characters))}]"


def has_extra_whitespace(text: Column) -> Column:
    """Return whether collapsing whitespace would change the text."""
    return reduce(
        or_,
        (
            text.contains(whitespace)
            for whitespace in ["  ", *string.whitespace.replace(" ", "")]
        ),
    )


@dataclass(frozen=True)
class TextRule:
    """Text cleaning steps, applied in field order before trimming spaces; null becomes ''.

    ``keep`` lists the allowed characters, and ``collapses`` replaces each run of whitespace with one space.
    """

    case: Callable[[Column], Column] | None = None
    folds: bool = False
    keep: str | None = None
    collapses: bool = False

    def cased(self, raw: Column) -> Column:
        """Apply the case conversion, if any."""
        return self.case(raw) if self.case else raw

    def folded(self, raw: Column, fold_map: FoldMap = ACCENT_FOLD_MAP) -> Column:
        """Apply the case conversion and accent folding. ASCII text skips the expensive folding step."""
        text = self.cased(raw)
        if not self.folds:
            return text
        return F.when(F.octet_length(raw) == F.length(raw), text).otherwise(
            fold_accents(text, fold_map)
        )

    def clean(self, raw: Column, fold_map: FoldMap = ACCENT_FOLD_MAP) -> Column:
        """Apply all cleaning steps."""
        text = self.folded(raw, fold_map)
        if self.keep:
            text = F.regexp_replace(text, negated_char_class(self.keep), "")
        if self.collapses:
            collapsed = F.regexp_replace(text, r"\s+", " ")
            # Deleting characters can make spaces adjacent; otherwise the raw text shows whether collapsing is needed.
            deletes_chars = self.keep or not all(fold_map.values())
            text = (
                collapsed
                if deletes_chars
                else F.when(has_extra_whitespace(raw), collapsed).otherwise(text)
            )
        return F.coalesce(F.trim(text), F.lit(""))

    def survives(self, raw: Column) -> Column:
        """Check whether the cleaned text would be non-empty, without cleaning it. Stops at the first retained character."""
        trimmed_chars = string.whitespace if self.collapses else " "
        if not self.keep:
            return raw.isNotNull() & raw.rlike(negated_char_class(trimmed_chars))
        retained_pattern = char_class(
            character for character in self.keep if character not in trimmed_chars
        )
        return raw.isNotNull() & self.cased(raw).rlike(
            f"{retained_pattern}|{char_class(ACCENT_FOLD_MAP)}"
            if self.folds
            else retained_pattern
        )


_NAME_EXTRA_CHARS = string.digits + string.whitespace + "-"
_LIST_EXTRA_CHARS = _NAME_EXTRA_CHARS + ","

TEXT_RULES = {
    "id": TextRule(),
    "code": TextRule(F.lower),
    "product_name": TextRule(
        folds=True, keep=string.ascii_letters + _NAME_EXTRA_CHARS, collapses=True
    ),
    "brands": TextRule(
        F.lower, folds=True, keep=string.ascii_lowercase + _LIST_EXTRA_CHARS
    ),
    "countries": TextRule(F.upper, keep=string.ascii_uppercase + _LIST_EXTRA_CHARS),
    "categories": TextRule(
        F.lower, folds=True, keep=string.ascii_lowercase + _LIST_EXTRA_CHARS
    ),
    "ingredients_text": TextRule(F.lower, folds=True, collapses=True),
}


def valid_grade(raw: Column) -> Column:
    """Return the grade in upper case, or null if it is not A to E."""
    grade = F.upper(F.trim(raw))
    return F.when(grade.isin(*GRADES), grade)


def valid_energy(raw: Column) -> Column:
    """Return the energy value if positive, else null. The source uses 0 for unknown."""
    return F.when(raw > 0, raw)


def valid_sugars(raw: Column) -> Column:
    """Return the sugar value if non-negative, else null. Zero is valid and means sugar-free."""
    return F.when(raw >= 0, raw)


VALUE_RULES = {
    "nutriscore_grade": valid_grade,
    "energy_100g": valid_energy,
    "sugars_100g": valid_sugars,
}
CLEANING_RULES = {name: rule.clean for name, rule in TEXT_RULES.items()} | VALUE_RULES


@built_once
def cleaned(name: str) -> Column:
    """Return the cleaning expression for the raw product column ``name``."""
    return CLEANING_RULES[name](F.col(name))


@built_once
def has_value(name: str) -> Column:
    """Return whether the raw product column ``name`` is neither empty nor null after cleaning."""
    return (
        TEXT_RULES[name].survives(F.col(name))
        if name in TEXT_RULES
        else cleaned(name).isNotNull()
    )
