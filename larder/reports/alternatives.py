"""Recommend a better-graded alternative for each poorly graded product.

Products are grouped by country and most specific category, then sorted by energy. The closest alternative
is a neighbour in that order, which avoids an all-pairs comparison. The rest of the group is searched only when
floating-point rounding makes the next neighbour equally close, for example with an extremely large energy value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleaning import POOR_GRADES
from larder.functions.lists import items
from larder.functions.numbers import is_finite
from larder.operators.ordered import ScanSpec, scan_groups
from larder.operators.rows import evaluate_once
from larder.operators.skew import join_lookup, pair_join
from larder.scratch import materialize
from larder.silver.members import explode_members
from larder.silver.products import read_staged
from larder.sources.schemas import COUNTRY

COMPARISON_KEYS = ("country_code", "category_name")


def find_healthier_alternatives(products: DataFrame) -> DataFrame:
    """For each poorly graded product and country, find the better-graded product in its category closest in energy."""
    grade, energy, candidate = map(F.col, ["nutriscore_grade", "energy_100g", "offer"])
    comparable = (
        products.filter(grade.isNotNull() & is_finite(energy))
        .withColumn(
            "category_name",
            evaluate_once(F.try_element_at(items("categories"), F.lit(-1))),
        )
        .filter(F.col("category_name").isNotNull())
    )
    products_by_country = materialize(
        explode_members(comparable, COUNTRY, "category_name", "id", grade, energy)
    )

    # Only the best candidate per energy value can be chosen. Its row has a null id, so it sorts first at that energy.
    best_candidate = F.min(F.struct(grade, "id", energy)).alias("offer")
    candidates = (
        products_by_country.filter(grade < max(POOR_GRADES))
        .groupBy(*COMPARISON_KEYS, energy)
        .agg(best_candidate)
    )
    scan_input = candidates.unionByName(
        products_by_country.filter(grade.isin(*POOR_GRADES)), allowMissingColumns=True
    )
    is_better_than = {
        poor_grade: candidate["nutriscore_grade"] < poor_grade
        for poor_grade in POOR_GRADES
    }

    # The first scan adds the next candidate's energy on each side to every candidate.
    # The second propagates the nearest candidate and that energy to the poorly graded products.
    def energy_columns(side: str) -> dict[str, Column]:
        return {
            f"{side}_{poor_grade}": F.when(is_better, energy)
            for poor_grade, is_better in is_better_than.items()
        }

    def neighbour_columns(side: str) -> dict[str, Column]:
        return {
            f"{side}_{poor_grade}": F.when(
                is_better,
                F.struct(candidate, F.col(f"{side}_{poor_grade}").alias("beyond")),
            )
            for poor_grade, is_better in is_better_than.items()
        }

    def get_neighbour(side: str) -> Column:
        return F.coalesce(
            *[
                F.when(grade == poor_grade, F.col(f"{side}_{poor_grade}"))
                for poor_grade in POOR_GRADES
            ]
        )

    def with_energy_gap(neighbour: Column) -> Column:
        return F.when(
            neighbour.isNotNull(),
            F.struct(_energy_gap(neighbour).alias("gap"), neighbour.alias("offer")),
        )

    below = get_neighbour("below")
    above = get_neighbour("above")
    nearest = F.least(with_energy_gap(below["offer"]), with_energy_gap(above["offer"]))
    is_tied = nearest["gap"] == F.least(
        F.abs(below["beyond"] - energy), F.abs(above["beyond"] - energy)
    )
    energy_scan = ScanSpec(energy_columns("below"), energy_columns("above"))
    neighbour_scan = ScanSpec(
        neighbour_columns("below"), neighbour_columns("above"), keep=candidate.isNull()
    )
    scanned = scan_groups(
        scan_input,
        COMPARISON_KEYS,
        ["energy_100g", "id"],
        energy_scan,
        neighbour_scan,
        sized_like=products_by_country,
    )
    match_columns = [
        nearest["offer"].alias("chosen"),
        F.when(is_tied, nearest["gap"]).alias("tied_gap"),
    ]
    return _break_ties(
        materialize(
            scanned.select("id", *COMPARISON_KEYS, grade, energy, *match_columns)
        ),
        candidates,
    ).select(
        F.col("id").alias("product_id"),
        *COMPARISON_KEYS,
        grade,
        F.col("chosen.id").alias("alternative_id"),
        F.col("chosen.nutriscore_grade").alias("alternative_grade"),
        F.col("chosen.energy_100g").alias("alternative_energy"),
    )


def _energy_gap(candidate: Column) -> Column:
    return F.abs(candidate["energy_100g"] - F.col("energy_100g"))


def _break_ties(matches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Resolve each ``tied_gap`` by grade, then id, among the group's better-graded candidates at that energy gap."""
    lookup_keys = [*COMPARISON_KEYS, "nutriscore_grade", "energy_100g"]
    candidate = F.col("offer")
    ties = matches.select(*lookup_keys, "tied_gap").dropna().distinct()
    if ties.isEmpty():
        return matches
    is_tied_candidate = (candidate["nutriscore_grade"] < F.col("nutriscore_grade")) & (
        _energy_gap(candidate) == F.col("tied_gap")
    )
    tied_candidates = pair_join(
        ties, candidates.select(*COMPARISON_KEYS, candidate), COMPARISON_KEYS
    ).filter(is_tied_candidate)
    best_candidates = materialize(
        tied_candidates.groupBy(lookup_keys).agg(F.min(candidate).alias("best"))
    )
    return join_lookup(
        matches, best_candidates, lookup_keys, spread_by=["id"]
    ).withColumn("chosen", F.coalesce("best", "chosen"))


def healthier_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an alternative for each product graded D or E: better grade, same category and country, closest energy."""
    return find_healthier_alternatives(read_staged(spark, data_dir))
