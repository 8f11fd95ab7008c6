"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place exposes partial writes, loses rows if the job fails, and
leaves stale data when a partition's last row moves to another partition. Instead, each change is
written to a new directory, then committed with a small manifest listing the active directories::

    work_orders/write=w3f9c.../created_day=2025-08-30/part-....parquet
    work_orders/_versions/0000000002.json

Writes never overwrite or delete existing files. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideledger.sources.files import COMPRESSION, Folder
from tideledger.sources.literals import create_literal_df

Partition = date | str | None
CommitMetadata = Mapping[str, int | str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: partitioning, write distribution and sort order.

    ``partition_by`` names a low-cardinality column, such as a date. Set ``partition_value`` to derive
    it if the input lacks it. ``gather_by`` rebalances rows by key before writing; adaptive query
    execution splits groups that are too large for one task. ``cluster_by`` sorts each file, so
    filters on those columns can skip Parquet pages of ``page_rows`` rows.
    """

    partition_by: str | None = None
    partition_value: Callable[[], Column] | None = None
    gather_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    page_rows: int = 20_000

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column, if the layout defines one."""
        if self.partition_value is None:
            return df
        return df.withColumn(self.partition_by, self.partition_value())

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame that already has its partition column to a new directory."""
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.gather_by:
            df = df.hint("rebalance", *self.gather_by)
        if self.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *self.cluster_by)
        writer = df.write.option("parquet.page.row.count.limit", self.page_rows)
        writer.partitionBy(*partition_cols).parquet(path, compression=COMPRESSION)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 means the table has never been written.

    ``marks`` holds metadata committed together with the data, such as the last streaming batch
    applied. It carries over to later versions until the whole table is replaced.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    marks: CommitMetadata = field(default_factory=dict)


class Table:
    """A versioned Parquet table with atomic writes."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._versions = Folder(spark, f"{path}/_versions")
        self._last_seen = TableVersion()
        self._last_read: tuple[tuple, DataFrame] | None = None

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        cached_version = self._last_seen
        version_number = cached_version.number or self._greatest_listed_number()
        while self._versions.has(_version_file(version_number + 1)):
            version_number += 1
        if version_number != cached_version.number:
            cached_version = self._last_seen = self._read_version(version_number)
        return cached_version

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the latest version. If ``partitions`` is given, all others are pruned before file listing."""
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(version.schema)
        folders = (
            version.folders
            if partitions is None
            else self._folders_of(version, partitions)
        )
        if not folders:
            return create_literal_df(self.spark, [], schema)
        # Listing a large table's files launches a Spark job, so reuse the last DataFrame for repeated reads.
        cache_key = (version.number, folders)
        last_read = self._last_read
        if last_read is None or last_read[0] != cache_key:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(
                *(f"{self.path}/{folder}" for folder in folders)
            ).select(*schema.names)
            last_read = self._last_read = (cache_key, df)
        return last_read[1]

    def partitions(self) -> list[str | None]:
        """List the table's partition values without scanning any data."""
        values = sorted(
            {folder.rpartition("=")[2] for folder in self.version().folders}
        )
        return [None if value == _NULL_PARTITION else value for value in values]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct values of this table's partition column in ``df``."""
        values_df = df.select(F.col(self.layout.partition_by)).distinct()
        return [
            value
            for (value,) in values_df.select(values_df[0].cast("string")).collect()
        ]

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> "Table":
        """Replace the table's data and schema with those of ``df``."""
        return self._write(df, self.version().number + 1, [], marks or {})

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> "Table":
        """Append rows. New columns are added to the end of the schema and are null in existing rows."""
        return self.replace_partitions(df, [], marks)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        marks: CommitMetadata | None = None,
    ) -> "Table":
        """Atomically drop the given partitions and append ``df``, leaving other files untouched."""
        base_version = self.version()
        if base_version.number:
            df = (
                self.read(partitions=[])
                .limit(0)
                .unionByName(df, allowMissingColumns=True)
            )
            _require_same_types(StructType.fromJson(base_version.schema), df.schema)
        dropped_folders = set(self._folders_of(base_version, partitions))
        retained_folders = [
            folder for folder in base_version.folders if folder not in dropped_folders
        ]
        return self._write(
            df,
            base_version.number + 1,
            retained_folders,
            {**base_version.marks, **(marks or {})},
        )

    def compact(self) -> "Table":
        """Rewrite the table to merge the small files left by repeated appends."""
        return self.replace(self.read(), self.version().marks)

    def unused_folders(self, retention: timedelta = timedelta(0)) -> list[str]:
        """List paths of data that was superseded, or written but never committed, more than ``retention`` ago."""
        cutoff = datetime.now(UTC) - retention
        root = Folder(self.spark, self.path)
        version = self.version()
        referenced_folders = set(version.folders)
        while (
            retention
            and version.number > 1
            and self._versions.modified_at(_version_file(version.number)) > cutoff
        ):
            version = self._read_version(version.number - 1)
            referenced_folders.update(version.folders)
        write_dirs = [name for name in root.names() if name.startswith("write=")]
        old_write_dirs = [
            name
            for name in write_dirs
            if not retention or root.modified_at(name) <= cutoff
        ]
        candidate_folders = {
            folder
            for write_dir in old_write_dirs
            for folder in self._folders_in(write_dir)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(candidate_folders - referenced_folders)
        ]

    def _read_version(self, version_number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._versions.read_text(_version_file(version_number)))
        )

    def _write(
        self,
        df: DataFrame,
        version_number: int,
        retained_folders: list[str],
        marks: CommitMetadata,
    ) -> "Table":
        df = self.layout.with_partition(df)
        write_dir = f"write=w{uuid4().hex}"
        self.layout.write(df, Folder(self.spark, self.path)[write_dir].claim().path)
        version = TableVersion(
            version_number,
            df.schema.jsonValue(),
            retained_folders + self._folders_in(write_dir),
            marks,
        )
        self._versions.publish_text(
            _version_file(version_number), json.dumps(asdict(version))
        )
        return self

    def _folders_in(self, write_dir: str) -> list[str]:
        if not self.layout.partition_by:
            return [write_dir]
        names = Folder(self.spark, f"{self.path}/{write_dir}").names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.layout.partition_by}=")
        ]

    def _folders_of(
        self, version: TableVersion, partitions: Iterable[Partition]
    ) -> list[str]:
        values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder for folder in version.folders if folder.rpartition("=")[2] in values
        ]

    def _greatest_listed_number(self) -> int:
        names = self._versions.names()
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )


def _version_file(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _require_same_types(existing: StructType, merged: StructType) -> None:
    changed_cols = [
        c.name
        for c in existing
        if c.dataType.simpleString() != merged[c.name].dataType.simpleString()
    ]
    if changed_cols:
        raise ValueError(
            f"changing the type of {', '.join(changed_cols)} needs a full refresh"
        )
