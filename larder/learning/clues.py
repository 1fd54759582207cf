"""Feature extraction for staged products: string features for a count-based classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.keys import surrogate_key
from larder.functions.lists import ingredients, items, split_distinct_items

# Products whose hashed id starts with one of these digits are held out as the test set.
TEST_DIGITS = ("0", "1", "2")


def assign_split() -> Column:
    """Assign a fixed fraction of ids to 'test' by hash, and the rest to 'train'."""
    return F.when(
        F.substring(surrogate_key("id"), 1, 1).isin(*TEST_DIGITS), "test"
    ).otherwise("train")


def main_category() -> Column:
    """Return the first (most general) category, or null if there is none."""
    return F.get(items("categories"), 0)


def log_bucket(amount: Column | str, buckets_per_doubling: int) -> Column:
    """Return the log-scale bucket index of an amount, or null for null and NaN."""
    return F.floor(buckets_per_doubling * F.log2(F.nanvl(amount, F.lit(None)) + 1))


def log_bucket_midpoint(bucket: Column, buckets_per_doubling: int) -> Column:
    """Return the amount at the log-scale midpoint of a ``log_bucket`` bucket."""
    return F.pow(F.lit(2.0), (bucket + 0.5) / buckets_per_doubling) - 1


def name_features() -> Column:
    """Return one feature per distinct word of the lowercased product name."""
    return _prefix_values(
        "name", F.array_distinct(F.split(F.lower("product_name"), " "))
    )


def ingredient_features() -> Column:
    """Return one feature per ingredient."""
    return _prefix_values("ingredient", ingredients("ingredients_text"))


def category_features() -> Column:
    """Return one feature per distinct category."""
    return _prefix_values("category", split_distinct_items("categories"))


def interaction_feature(**values: Column) -> Column:
    """Combine the values into one feature cross so the classifier can model their interaction."""
    parts = [F.concat_ws("=", F.lit(name), value) for name, value in values.items()]
    return F.array(F.concat_ws("&", *parts))


def _prefix_values(prefix: str, values: Column) -> Column:
    return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}="), value))
