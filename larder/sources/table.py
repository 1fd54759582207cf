"""A Parquet table with atomic writes, so an interrupted job cannot corrupt it.

Each write goes to a new numbered subfolder and is committed only once Spark adds the ``_SUCCESS``
marker. Nothing is overwritten, renamed or deleted, so this also works on object stores, and readers
of an earlier snapshot are unaffected. Each folder name records the previous committed write, so readers
check only the latest marker, regardless of the number of batches. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from larder.operators.rows import latest_per_key, union_all, null_safe_anti_join
from larder.sources.folders import Folder
from larder.sources.inputs import create_empty_df
from larder.sources.schemas import FLAG

# Upserts since the last full write are merged on read; beyond this many, the table is compacted.
MAX_DELTA_WRITES = 8

# Partition label for null values.
NO_LABEL = "none"

_PARTITION_COLUMN = "part"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(full|upsert|batch)(\d*)(?:-after(\d+))?")
_TOMBSTONE_FIELD = StructField("_removed", FLAG)


@dataclass(frozen=True)
class Partitioning:
    """A table's partition expression. If ``gathered``, rows are shuffled to avoid one file per task and partition."""

    value: Callable[[], Column]
    gathered: bool = True

    def label(self) -> Column:
        """Return the partition value as a string, using ``NO_LABEL`` for nulls."""
        return F.coalesce(self.value().cast("string"), F.lit(NO_LABEL))


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's location and schema. Tables with a ``key`` are upserted; others are appended to.

    ``defaults`` provides values for columns that are missing on write.
    """

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True, order=True)
class _Write:
    number: int
    kind: str
    batch: int
    follows: int
    folder: str


class Table:
    """Reads and writes the table described by a ``TableSpec``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return bool(self._live_writes())

    def last_batch(self) -> int:
        """Return the highest appended batch number, or 0 if there is none."""
        return max((write.batch for write in self._live_writes()), default=0)

    def read(self, partition_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        Partitions whose label fails ``partition_filter`` are pruned, but their uncompacted upserts may still appear.
        """
        writes = self._live_writes()
        base_df = self._scan(
            [write for write in writes if write.kind != "upsert"],
            self.spec.schema,
            partition_filter,
        )
        upsert_dfs = [
            self._changes(write) for write in writes if write.kind == "upsert"
        ]
        return self._apply(base_df, union_all(upsert_dfs)) if upsert_dfs else base_df

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        label_col = self.spec.partitioning.label()
        labels = (
            {row[0] for row in df.select(label_col).distinct().collect()}
            if self.exists()
            else set()
        )
        return self.read(labels.__contains__).filter(label_col.isin(labels))

    def read_batch(self, batch_number: int) -> DataFrame:
        """Read the rows appended under ``batch_number``."""
        return self._scan(
            [write for write in self._live_writes() if write.batch == batch_number],
            self.spec.schema,
        )

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded and aborted writes, which a retention job can delete."""
        live_writes = self._live_writes()
        stale_writes = [
            write
            for write in self._attempts()
            if live_writes and write < live_writes[-1] and write not in live_writes
        ]
        return [f"{self.path}/{write.folder}" for write in stale_writes]

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, self.spec.schema, "full")

    def append(self, df: DataFrame, batch_number: int | None = None) -> DataFrame:
        """Append ``df`` as a numbered batch and return the stored rows. Reusing a number replaces that batch."""
        return self._write(
            df, self.spec.schema, f"batch{batch_number or self.last_batch() + 1}"
        )

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Delete the keys in ``removed``, then upsert ``df``. Only the changes are written."""
        writes = self._live_writes()
        if not writes:
            self.replace(df)
            return
        changes_df = self._with_defaults(df).select(
            *self.spec.schema.names, F.lit(False).alias(_TOMBSTONE_FIELD.name)
        )
        if removed is not None:
            tombstones_df = removed.select(
                *self.spec.key, F.lit(True).alias(_TOMBSTONE_FIELD.name)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            changes_df, StructType([*self.spec.schema, _TOMBSTONE_FIELD]), "upsert"
        )
        if len(writes) > MAX_DELTA_WRITES:
            self.replace(self.read())

    def _changes(self, write: _Write) -> DataFrame:
        df = self._scan([write], StructType([*self.spec.schema, _TOMBSTONE_FIELD]))
        return df.withColumns(
            {"_write": F.lit(write.number), "_kept": ~F.col(_TOMBSTONE_FIELD.name)}
        )

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(
            changes_df, self.spec.key, ["_write", "_kept"]
        ).filter("_kept")
        return null_safe_anti_join(base_df, changes_df, self.spec.key).unionByName(
            latest_df.select(*base_df.columns)
        )

    def _scan(
        self,
        writes: list[_Write],
        schema: StructType,
        partition_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        folders = [f"{self.path}/{write.folder}" for write in writes]
        if partition_filter:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in Folder(self.spark, folder).children()
                if name.startswith(f"{_PARTITION_COLUMN}=")
                and partition_filter(name.partition("=")[2])
            ]
        return (
            self._files_below(folders, schema)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def _files_below(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, schema: StructType, write_label: str) -> DataFrame:
        folder = f"{self.path}/{self._next_folder(write_label)}"
        columns = [
            F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in schema
        ]
        df = self._with_defaults(df).select(columns)
        partitioning = self.spec.partitioning
        writer = df.write
        if partitioning and write_label != "upsert":
            df = df.withColumn(_PARTITION_COLUMN, partitioning.label())
            output_df = (
                df.hint("rebalance", _PARTITION_COLUMN) if partitioning.gathered else df
            )
            writer = output_df.write.partitionBy(_PARTITION_COLUMN)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return self._files_below([folder], schema)

    def _with_defaults(self, df: DataFrame) -> DataFrame:
        missing_columns = {
            name: F.lit(value)
            for name, value in self.spec.defaults.items()
            if name not in df.columns
        }
        return df.withColumns(missing_columns) if missing_columns else df

    def _next_folder(self, write_label: str) -> str:
        attempts = self._attempts()
        name = f"{1 + max((write.number for write in attempts), default=0):08d}-{write_label}"
        last_commit = next(self._finished(attempts), None)
        return f"{name}-after{last_commit.number}" if last_commit else name

    def _attempts(self) -> list[_Write]:
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self._folder.children())
        )
        return sorted(
            _Write(int(m[1]), m[2], int(m[3] or 0), int(m[4] or 0), m[0])
            for m in matches
        )

    def _finished(self, attempts: list[_Write]) -> Iterator[_Write]:
        """Yield committed writes, newest first. A committed write's predecessor needs no ``_SUCCESS`` check."""
        predecessor_number = None
        for write in reversed(attempts):
            if write.number == predecessor_number or self._folder.contains(
                f"{write.folder}/_SUCCESS"
            ):
                predecessor_number = write.follows
                yield write

    def _live_writes(self) -> list[_Write]:
        """Return the last committed full write and all later commits, keeping only the latest write per batch."""
        live_writes: list[_Write] = []
        seen_batches: set[int] = set()
        for write in self._finished(self._attempts()):
            if write.batch in seen_batches:
                continue
            live_writes.append(write)
            if write.kind == "full":
                break
            if write.kind == "batch":
                seen_batches.add(write.batch)
        return live_writes[::-1]
