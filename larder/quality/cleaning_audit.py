"""Audit which raw rows staging drops and which values and characters it changes."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleaning import (
    LEGACY_FOLD_MAP,
    LEGACY_FOLD_OVERRIDES,
    CLEANING_RULES,
    TEXT_RULES,
    VALUE_RULES,
    char_class,
    cleaned,
    has_value,
)
from larder.operators.rows import stack_variants, add_zero_counts
from larder.operators.skew import join_lookup
from larder.silver.products import get_latest_rows, read_raw
from larder.sources.schemas import NUTRIENTS, PRODUCT_COLUMNS

CLEANING_EFFECTS = ("missing", "wiped", "changed", "unchanged")


def audit_row_outcomes(raw: DataFrame) -> DataFrame:
    """Return each raw row's cleaned ID, its staging outcome and the ``load_seq`` of the row retained for that ID.

    Each row is compared with the retained row column by column, cheapest first. A column is cleaned only if all
    preceding columns match and its raw values differ, which is rare.
    """
    latest_row = F.col("kept")

    def matches_latest(name: str) -> Column:
        return F.col(name).eqNullSafe(latest_row[name]) | cleaned(name).eqNullSafe(
            CLEANING_RULES[name](latest_row[name])
        )

    cols_by_cost = [*VALUE_RULES, *(name for name in TEXT_RULES if name != "id")]
    outcome = (
        F.when(F.coalesce(F.trim("product_name"), F.lit("")) == "", "blank_name")
        .when(~has_value("product_name"), "name_cleans_to_empty")
        .when(F.col("load_seq") == latest_row["load_seq"], "kept")
        .when(F.col("id") == "", "blank_id_collapsed")
        .when(reduce(and_, map(matches_latest, cols_by_cost)), "repeat")
        .otherwise("superseded")
    )
    latest_by_id = get_latest_rows(raw).select(
        "id", F.struct("load_seq", *cols_by_cost).alias("kept")
    )
    return join_lookup(
        raw.withColumn("id", cleaned("id")),
        latest_by_id,
        ["id"],
        spread_by=["load_seq"],
    ).select(
        "load_seq",
        F.col("id").alias("product_id"),
        outcome.alias("outcome"),
        latest_row["load_seq"].alias("kept_load_seq"),
    )


def count_cleaning_effects(raw: DataFrame) -> DataFrame:
    """Count the values in each product column that are missing, or are emptied, changed or unchanged by cleaning."""

    def classify_effect(name: str) -> Column:
        value = F.col(name)
        is_missing = (
            value.isNull() if name in NUTRIENTS else value.isNull() | (value == "")
        )
        return (
            F.when(is_missing, 0)
            .when(~has_value(name), 1)
            .when(cleaned(name) != value, 2)
            .otherwise(3)
        )

    # There are few distinct combinations of effects, so aggregate before unpivoting the columns.
    pattern_counts = raw.groupBy(
        *[classify_effect(name).alias(name) for name in PRODUCT_COLUMNS]
    ).count()
    effects = pattern_counts.select(
        stack_variants(
            "column_name", {n: {"effect": F.col(n)} for n in PRODUCT_COLUMNS}
        ),
        "count",
    )
    return (
        add_zero_counts(effects, "column_name", PRODUCT_COLUMNS, "count")
        .groupBy("column_name")
        .agg(
            *[
                F.sum(
                    F.when(F.col("effect") == effect_code, F.col("count")).otherwise(0)
                ).alias(f"{name}_rows")
                for effect_code, name in enumerate(CLEANING_EFFECTS)
            ]
        )
    )


def find_accent_folding_differences(raw: DataFrame) -> DataFrame:
    """Return the values for which the legacy and corrected accent maps give different results.

    Only values containing a letter that the legacy map folds incorrectly are cleaned.
    """
    letters = [*LEGACY_FOLD_OVERRIDES, *map(str.upper, LEGACY_FOLD_OVERRIDES)]
    # A single range check rejects most characters much faster than the full character class.
    misfolded_pattern = f"[{min(letters)}-{max(letters)}](?<={char_class(letters)})"

    def clean_with_both_maps(name: str) -> Column:
        legacy = TEXT_RULES[name].clean(F.col(name), LEGACY_FOLD_MAP)
        versions = F.struct(
            cleaned(name).alias("corrected_value"), legacy.alias("legacy_value")
        )
        return F.when(F.col(name).rlike(misfolded_pattern), versions)

    folded_exprs = {
        name: {"versions": clean_with_both_maps(name)}
        for name, rule in TEXT_RULES.items()
        if rule.folds
    }
    values = raw.select("load_seq", stack_variants("column_name", folded_exprs)).select(
        "load_seq", "column_name", "versions.*"
    )
    return values.filter(F.col("corrected_value") != F.col("legacy_value"))


def count_deleted_characters(raw: DataFrame) -> DataFrame:
    """Count the characters deleted by cleaning and the rows affected, per column and code point."""
    deleted_exprs = {
        name: {
            "deleted": F.regexp_replace(
                rule.folded(F.col(name)), f"{char_class(rule.keep)}+", ""
            )
        }
        for name, rule in TEXT_RULES.items()
        if rule.keep
    }
    deleted = F.col("deleted")
    character = F.col("character")
    counts = (
        raw.select(stack_variants("column_name", deleted_exprs))
        .filter(deleted != "")
        .groupBy("column_name", deleted)
        .count()
    )
    characters = F.array_distinct(F.regexp_extract_all(deleted, F.lit("(?s)."), 0))
    occurrences = F.length(deleted) - F.length(F.replace(deleted, character))
    return (
        counts.withColumn("character", F.explode(characters))
        .groupBy("column_name", F.ascii(character).alias("code_point"))
        .agg(
            F.sum(F.col("count") * occurrences).alias("occurrences"),
            F.sum("count").alias("row_count"),
        )
    )


def staging_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw row's staging outcome, to explain why a row is missing from silver."""
    return audit_row_outcomes(read_raw(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values the cleaning rules affect in each column."""
    return count_cleaning_effects(read_raw(spark, data_dir))


def accent_map_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values whose keys and history would change when migrating from the legacy accent map."""
    return find_accent_folding_differences(read_raw(spark, data_dir))


def dropped_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the characters removed by each column's allowlist, as a guide to extending it."""
    return count_deleted_characters(read_raw(spark, data_dir))
