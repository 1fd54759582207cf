"""Batch and streaming readers. Each input table is a file or directory ``NAME.parquet`` in the data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from larder.session import get_parallelism
from larder.sources.folders import Folder
from larder.sources.schemas import INPUT_SCHEMAS, LANDED_FILES, require_schema

# Maximum files per task in a micro-batch, which limits the work lost when a stream stops.
BATCH_FILES_PER_TASK = 32


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_checked_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table after validating its schema, so missing columns are not silently read as null."""
    require_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet").schema,
        INPUT_SCHEMAS[name],
        name,
    )
    return read_input(spark, data_dir, name)


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return Folder(spark, data_dir).contains(f"{name}.parquet")


def read_optional_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with schema validation, or return an empty DataFrame if it does not exist."""
    if not has_input(spark, data_dir, name):
        return create_empty_df(spark, INPUT_SCHEMAS[name])
    return read_checked_input(spark, data_dir, name)


def read_landing_folder(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively read non-empty files into the ``landed_files`` schema, skipping directories that do not exist."""
    existing_paths = [
        _escape_glob(folder) for folder in folders if Folder(spark, folder).exists()
    ]
    if not existing_paths:
        return create_empty_df(spark, LANDED_FILES)
    return _as_landed_files(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )


def stream_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files arriving anywhere under ``folder``, with the same schema as ``read_landing_folder``."""
    reader = (
        _create_stream_reader(spark)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    return _as_landed_files(reader.schema(schema).load(_escape_glob(folder)))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    reader = _create_stream_reader(spark, files_per_batch).schema(INPUT_SCHEMAS[name])
    # The file source requires a directory or glob; the braces make this a glob, which also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader with a bounded micro-batch size and effectively no file age limit."""
    batch_size = files_per_batch or BATCH_FILES_PER_TASK * get_parallelism(spark)
    return spark.readStream.options(maxFileAge="36500d", maxFilesPerTrigger=batch_size)


def _as_landed_files(files: DataFrame) -> DataFrame:
    return files.select(
        "path", "modificationTime", F.col("content").cast("string")
    ).toDF(*LANDED_FILES.names)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
