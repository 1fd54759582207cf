"""Cluster products into segments by energy and sugars, regardless of their declared categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import MAX_ENERGY, MAX_SUGARS
from larder.scratch import materialize
from larder.silver.products import read_staged
from larder.sources.schemas import NUTRIENTS

NUM_SEGMENTS = 8
GRID_STEPS = 100
SEED = 7


def segment_products(
    products: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each product with valid nutrient values to its nearest k-means centroid.

    Products are first aggregated into the cells of a fixed grid. k-means then runs on the weighted
    cells, so the products are scanned only twice regardless of the number of iterations.
    """
    energy, sugars = map(F.col, NUTRIENTS)
    valid_products = products.filter((energy <= MAX_ENERGY) & (sugars <= MAX_SUGARS))
    points = materialize(
        valid_products.select(F.col("id").alias("product_id"), energy, sugars)
    )
    x, y = energy / MAX_ENERGY, sugars / MAX_SUGARS
    grid = points.groupBy(
        F.floor(x * GRID_STEPS).alias("across"), F.floor(y * GRID_STEPS).alias("up")
    ).agg(
        array_to_vector(F.array(F.avg(x), F.avg(y))).alias("features"),
        F.count("*").alias("products"),
    )
    # The grid has at most 101 x 101 cells. Sorting them makes the centroids reproducible on any Spark cluster.
    cells = materialize(grid.repartition(1).sortWithinPartitions("across", "up"))
    centroids = [(0.0, 0.0)]
    if not cells.isEmpty():
        # The block solver fails when there are fewer distinct points than segments.
        model = KMeans(
            k=num_segments,
            weightCol="products",
            seed=SEED,
            tol=0.5 / GRID_STEPS,
            solver="row",
        ).fit(cells)
        centroids = sorted(
            {tuple(centroid.tolist()) for centroid in model.clusterCenters()}
        )

    candidates = [
        F.struct(
            F.hypot(x - centroid_x, y - centroid_y).alias("distance"),
            F.lit(segment_id).alias("segment"),
            F.lit(centroid_x * MAX_ENERGY).alias("centre_energy"),
            F.lit(centroid_y * MAX_SUGARS).alias("centre_sugars"),
        )
        for segment_id, (centroid_x, centroid_y) in enumerate(centroids, start=1)
    ]
    assigned = points.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assigned.select(*points.columns, "nearest.*").drop("distance")


def nutrition_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign staged products to k-means segments by energy and sugars."""
    return segment_products(read_staged(spark, data_dir))
