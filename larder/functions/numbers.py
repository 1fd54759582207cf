"""Parse and aggregate nutrient amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds per 100 g of any food, based on pure fat and pure sugar.
MAX_ENERGY = 900.0
MAX_SUGARS = 100.0

_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def decimal_value(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces; return null if invalid.

    Stricter than a cast, which also accepts ``NaN``, ``Infinity``, ``1d`` and hexadecimal.
    """
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < F.lit(float("inf"))


def weighted_mean(value_column: str, weight_column: str) -> Column:
    """Aggregate the non-null values into a weighted mean, or null if there are none."""
    value = F.col(value_column)
    weight = F.col(weight_column)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
