"""Gap filling for daily time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Fill the date gaps in a DataFrame of daily counts with rows of zeros.

    The input has one row per day, so it is small enough to sort in a single task.
    """
    gap_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    exploded = df.withColumn("_until", gap_end).withColumn(
        "_day", F.explode_outer(F.sequence(date_col, "_until"))
    )
    is_original_row = F.col("_day").eqNullSafe(F.col(date_col))
    counts = [
        F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name != date_col
    ]
    return exploded.select(F.col("_day").alias(date_col), *counts)
