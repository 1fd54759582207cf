"""Comma-separated lists and ingredient labels as arrays.

One regular expression splits, trims and drops blanks at once, which keeps the work in generated code.
"""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIST_ITEM = r"[^, ](?:[^,]*[^, ])?"

# From the start of a piece: skip the padding, pass its first letter, and end on its last unpadded character.
_INGREDIENT_PATTERN = (
    rf"(?<![^,;()])[ ._]*+([^,;(){ascii_lowercase}]*+[a-z](?:[^,;()]*[^,;() ._])?)"
)


def items(text: Column | str) -> Column:
    """The non-empty items of a list, trimmed of spaces, in order and with repeats."""
    return F.regexp_extract_all(text, F.lit(_LIST_ITEM), 0)


def split_distinct_items(text: Column | str) -> Column:
    """The distinct items of a list, in order of first appearance."""
    return F.array_distinct(items(text))


def slots(values: Column | str) -> Column:
    """How many fact rows an array multiplies a product by: its size, an empty one counting as 1."""
    return F.greatest(F.size(values), F.lit(1)).cast("long")


def ingredients(label: Column | str) -> Column:
    """The distinct ingredients of a cleaned label, in order of first appearance.

    The label is cut at commas, semicolons and parentheses. Pieces are trimmed of spaces, periods
    and underscores, and count only if they hold a letter, which leaves out bare percentages.
    """
    return F.array_distinct(F.regexp_extract_all(label, F.lit(_INGREDIENT_PATTERN), 1))
