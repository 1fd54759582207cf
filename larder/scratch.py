"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from larder.session import is_local
from larder.sources.folders import Folder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_CLEANUP: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique checkpoint subdirectory, deleted when the application or enclosing ``short_lived`` block ends."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary(
        f"larder-{purpose}-{uuid.uuid4().hex}", _CLEANUP.get()
    )


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block, so they do not accumulate in loops."""
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP.reset, _CLEANUP.set(cleanup))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back to truncate its lineage, using ``spark`` to read if given.

    Parquet is used rather than ``checkpoint()`` because it is compressed, supports column pruning,
    stores row counts in its footers and gives the optimizer accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
