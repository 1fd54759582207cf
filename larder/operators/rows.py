"""Row-level operators for unions, counts, unpivoting, top-N selection and anti joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows(
    dfs: Mapping[tuple[str, ...], DataFrame], label_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return one row per DataFrame, with its key in ``label_cols`` and its row count (0 if empty) in ``count_col``.

    If an input already has ``count_col``, that column is summed instead. All inputs share one shuffle.
    """
    spark = next(iter(dfs.values())).sparkSession
    zero_counts = spark.range(len(dfs), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0).alias(count_col)
    )
    weighted_dfs = [
        df.selectExpr(
            f"{index} AS id",
            count_col if count_col in df.columns else f"1 AS {count_col}",
        )
        for index, df in enumerate(dfs.values())
    ]
    counts = (
        union_all([zero_counts, *weighted_dfs])
        .groupBy("id")
        .agg(F.sum(count_col).alias(count_col))
    )
    keys = [
        F.get(F.lit(list(values)), "id").alias(label_col)
        for label_col, values in zip(label_cols, zip(*dfs))
    ]
    return counts.select(*keys, count_col)


def stack_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a ``select`` expression that unpivots to one row per variant: its name in ``label_col``, then its values.

    This handles several columns with one scan and one shuffle, whereas a union would scan the table for each.
    """
    structs = [
        F.struct(
            F.lit(variant).alias(label_col),
            *[value.alias(name) for name, value in values.items()],
        )
        for variant, values in variants.items()
    ]
    return F.inline(F.array(*structs))


def add_zero_counts(
    counts: DataFrame, label_col: str, labels: Iterable[str], count_col: str
) -> DataFrame:
    """Append a zero-count row per label, so grouping by ``label_col`` returns every label even on empty input."""
    zero_counts = stack_variants(
        label_col, {label: {count_col: F.lit(0)} for label in labels}
    )
    return counts.unionByName(
        counts.sparkSession.range(1, numPartitions=1).select(zero_counts),
        allowMissingColumns=True,
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``select`` or ``withColumn`` expression so that downstream filters do not recompute it.

    Catalyst inlines a column's expression into every filter that references it, but not across a generator.
    """
    return F.explode(F.array(expr))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit inside every map task before the shuffle (a partial ``WindowGroupLimit``,
    for limits up to 1,000), so a hot key shuffles at most ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the ``order`` columns."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose join key is not in ``right``, treating nulls as equal."""
    right_keys = right.select(*[F.col(key).alias(f"_taken_{key}") for key in keys])
    return left.join(
        right_keys,
        [F.col(key).eqNullSafe(F.col(f"_taken_{key}")) for key in keys],
        "left_anti",
    )
