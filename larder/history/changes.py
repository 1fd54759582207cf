"""Change detection for products: snapshot diffs, grade transitions and ingredient changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.days import MICROS_PER_DAY, micros_between
from larder.functions.lists import ingredients
from larder.history.snapshots import read_history
from larder.history.timeline import grade_or_none
from larder.operators.ordered import ScanSpec, scan_groups
from larder.operators.rows import latest_per_key, evaluate_once, stack_variants
from larder.operators.snapshot import is_open
from larder.silver.products import read_staged
from larder.sources.schemas import PRODUCT_COLUMNS, TRACKED_COLUMNS, VERSION_ORDER


def compare_with_history(products: DataFrame, history: DataFrame) -> DataFrame:
    """Diff staged products against their current versions, returning the change type and changed columns per id.

    ``untracked`` marks a change that a snapshot would ignore, such as new brands or energy.
    """
    compare_columns = PRODUCT_COLUMNS[1:]
    current_versions = latest_per_key(history.filter(is_open()), ["id"], VERSION_ORDER)
    old, new = F.col("old"), F.col("new")
    joined = products.select("id", F.struct(*compare_columns).alias("new")).join(
        current_versions.select("id", F.struct(*compare_columns).alias("old")),
        "id",
        "full",
    )
    column_diffs = {
        name: F.when(~old[name].eqNullSafe(new[name]), name) for name in compare_columns
    }
    change_type = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "missing")
        .when(
            F.coalesce(*[column_diffs[name] for name in TRACKED_COLUMNS]).isNotNull(),
            "changed",
        )
        .when(F.coalesce(*column_diffs.values()).isNotNull(), "untracked")
        .otherwise("unchanged")
    )
    changed_columns = F.when(old.isNull() | new.isNull(), "").otherwise(
        F.concat_ws(",", *column_diffs.values())
    )
    return joined.select(
        "id", change_type.alias("change_type"), changed_columns.alias("changed_columns")
    )


def count_grade_transitions(history: DataFrame) -> DataFrame:
    """Count transitions and distinct products per grade pair, with the average days spent in the previous grade."""
    versions = history.select("id", *VERSION_ORDER, grade_or_none().alias("to_grade"))
    grade = F.col("to_grade")
    change_spec = ScanSpec(
        previous={"from_grade": grade}, keep=~F.col("from_grade").eqNullSafe(grade)
    )
    periods = scan_groups(
        versions,
        ["id"],
        VERSION_ORDER,
        change_spec,
        ScanSpec(previous={"since": F.col("valid_from")}),
    )
    return (
        periods.filter(F.col("from_grade").isNotNull())
        .groupBy("from_grade", "to_grade")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("id").alias("products"),
            F.avg(micros_between("since", "valid_from") / MICROS_PER_DAY).alias(
                "avg_days"
            ),
        )
    )


def find_ingredient_changes(history: DataFrame) -> DataFrame:
    """Return the ingredients each version added or removed, skipping pairs where either list is missing."""
    text, old, new = map(F.col, ["ingredients_text", "old", "new"])
    versions = history.filter(F.col("id") != "").select(
        "id", *VERSION_ORDER, "ingredients_text"
    )
    changed = scan_groups(
        versions,
        ["id"],
        VERSION_ORDER,
        ScanSpec(previous={"label_before": text}, keep=F.col("label_before") != text),
    )
    parsed = changed.withColumn(
        "old", evaluate_once(ingredients("label_before"))
    ).withColumn("new", evaluate_once(ingredients(text)))
    differences = {
        "added": {"names": F.array_except(new, old)},
        "removed": {"names": F.array_except(old, new)},
    }
    return (
        parsed.filter((F.size(old) > 0) & (F.size(new) > 0))
        .select("id", *VERSION_ORDER, stack_variants("change_type", differences))
        .select(
            "version_id",
            F.explode("names").alias("ingredient"),
            "id",
            "change_type",
            "valid_from",
        )
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product with its current version so that consumers can fetch only the changes."""
    return compare_with_history(
        read_staged(spark, data_dir), read_history(spark, data_dir)
    )


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade transition matrix, with the average time spent in the previous grade."""
    return count_grade_transitions(read_history(spark, data_dir))


def ingredient_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredients added or removed in each new product version."""
    return find_ingredient_changes(read_history(spark, data_dir))
