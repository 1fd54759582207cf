"""Country reference data: official names, codes and other aliases."""

from functools import cache

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_registered_countries(
    spark: SparkSession, register: DataFrame | None = None
) -> DataFrame:
    """Return ``country_name``, ``abbreviations`` and ``authority`` (0 for ``register`` rows, 1 for ISO 3166)."""
    names, codes = zip(*_load_iso_3166(spark.sparkContext))
    iso_df = spark.createDataFrame(
        pa.table({"country_name": list(names), "abbreviations": list(codes)})
    )
    countries = iso_df.withColumn("authority", F.lit(1))
    return (
        countries
        if register is None
        else countries.union(register.select(*iso_df.columns, F.lit(0)))
    )


@cache
def _load_iso_3166(sc: SparkContext) -> list[tuple[str, list[str]]]:
    """Load English names with alpha-2 and alpha-3 codes from the JVM, to avoid maintaining a list here."""
    locale = getattr(sc._jvm, "java.util.Locale")
    english = locale.ENGLISH
    regions = {code: locale("", code) for code in locale.getISOCountries()}
    return [
        (region.getDisplayCountry(english), [code, region.getISO3Country()])
        for code, region in regions.items()
    ]
