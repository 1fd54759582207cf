"""Helpers for running NumPy and Arrow kernels on size-bounded batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.operators.skew import estimate_size_bytes
from larder.scratch import get_checkpoint_dir
from larder.session import get_parallelism
from larder.sources.folders import Folder

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 256 << 10

# Kernel output: one Arrow array, NumPy array or list per column of its schema.
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for kernels: nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Callable[[pa.Array], Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from batches of ``input_col``, replacing any of the same name."""
    _prepare_session(df.sparkSession)

    def apply_kernel(values: pa.Array) -> pa.Array:
        return _to_record_batch(kernel(values), schema).to_struct_array()

    result = F.arrow_udf(apply_kernel, from_arrow_schema(schema))(input_col)
    return df.withColumns({name: result[name] for name in schema.names})


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``kernel`` to each partition's iterator of non-empty Arrow batches and return the rows it yields."""
    _prepare_session(df.sparkSession)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, schema)
            for columns in kernel(batch for batch in batches if batch.num_rows)
        )

    return df.mapInArrow(apply_kernel, from_arrow_schema(schema))


def map_cells(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Repartition and sort by ``cell``, then apply ``kernel`` to batches that contain only complete cells.

    The caller must bound the cell size. Unlike a grouped map UDF, one call can process several small cells.
    """

    def apply_to_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            last_cell_start = int(np.searchsorted(cells, cells[-1]))
            if last_cell_start or (
                buffered and buffered[-1]["cell"][0].as_py() != cells[0]
            ):
                yield from kernel(
                    pa.concat_batches([*buffered, batch.slice(0, last_cell_start)])
                )
                buffered = []
            buffered.append(batch.slice(last_cell_start))
        if buffered:
            yield from kernel(pa.concat_batches(buffered))

    return map_batches(
        df.repartition("cell").sortWithinPartitions("cell"),
        apply_to_complete_cells,
        schema,
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input smaller than one file split, which might otherwise run as a single task."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(get_parallelism(spark), size_bytes // MIN_TASK_BYTES)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < split_bytes
        else df
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    """Distribute the library to the executors and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _distribute_library(spark.sparkContext)


@cache
def _distribute_library(sc: SparkContext) -> None:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        stack = [("larder", resources.files("larder"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                zip_file.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    # Executors added later also fetch the archive, so it must exist for the lifetime of the application.
    archive_name = f"larder-library-{uuid.uuid4().hex}"
    folder = Folder(
        spark, Folder(spark, get_checkpoint_dir(spark)).make_temporary(archive_name)
    )
    sc.addPyFile(folder.write(f"{archive_name}.zip", archive.getvalue()))
