"""Plausibility checks for staged values that pass validation but cannot be correct."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import MAX_ENERGY, MAX_SUGARS
from larder.operators.rows import stack_variants
from larder.silver.products import read_staged

# Valid GTIN barcode lengths: EAN-8, UPC-A, EAN-13 and GTIN-14.
GTIN_LENGTHS = (8, 12, 13, 14)

KILOJOULES_PER_KILOCALORIE = 4.184

# Sugars provide 4 kcal per gram; allow a 10% tolerance for imprecise labels.
MIN_ENERGY_PER_SUGAR_GRAM = 3.6


def check_barcodes(products: DataFrame) -> DataFrame:
    """Return each product's barcode with a validation status and, if valid, its canonical 14-digit GTIN."""
    code = F.col("code")
    padded = F.col("padded")
    width = max(GTIN_LENGTHS)

    def digit_at(position: int) -> Column:
        return F.substring(padded, position, 1).try_cast("int")

    checksum = sum(
        digit_at(position) * (3 if position % 2 else 1)
        for position in range(1, width + 1)
    )
    status = (
        F.when(code == "", "missing")
        .when(code.rlike(r"\D"), "not_numeric")
        .when(~code.rlike("[^0]"), "placeholder")
        .when(~F.length(code).isin(*GTIN_LENGTHS), "wrong_length")
        .when(checksum % 10 != 0, "wrong_check_digit")
        .otherwise("valid")
    )
    with_status = products.withColumn("padded", F.lpad(code, width, "0")).withColumn(
        "status", status
    )
    gtin = F.when(F.col("status") == "valid", padded)
    return with_status.select(
        F.col("id").alias("product_id"), code, "status", gtin.alias("gtin")
    )


def check_nutrient_limits(products: DataFrame) -> DataFrame:
    """Return one row per product and violated physical limit, suggesting a kcal value if energy appears to be in kJ."""
    energy = F.col("energy_100g")
    sugars = F.col("sugars_100g")
    converted_kcal = energy / KILOJOULES_PER_KILOCALORIE
    is_kilojoules = (energy > MAX_ENERGY) & (converted_kcal <= MAX_ENERGY)
    fault_conditions = {
        "energy_in_kilojoules": is_kilojoules,
        "energy_impossible": converted_kcal > MAX_ENERGY,
        "sugars_impossible": sugars > MAX_SUGARS,
        "sugars_exceed_energy": (sugars <= MAX_SUGARS)
        & (sugars * MIN_ENERGY_PER_SUGAR_GRAM > energy),
    }
    check_results = products.select(
        "*",
        stack_variants(
            "fault",
            {
                fault: {"applies": condition}
                for fault, condition in fault_conditions.items()
            },
        ),
    )
    suggested_energy = F.when(
        F.col("fault") == "energy_in_kilojoules", converted_kcal
    ).alias("suggested_energy")
    return check_results.filter("applies").select(
        F.col("id").alias("product_id"), "fault", energy, sugars, suggested_energy
    )


def barcode_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the length and check digit of every staged product's barcode."""
    return check_barcodes(read_staged(spark, data_dir))


def impossible_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products with physically impossible energy or sugar values, regardless of category."""
    return check_nutrient_limits(read_staged(spark, data_dir))
