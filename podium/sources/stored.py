"""Versioned output tables that are safe against failed or repeated runs.

Every write goes to a new numbered directory and is committed once Spark writes `_SUCCESS` there.
Readers see the previous snapshot until then, and data from earlier runs is never deleted.

    ratings/00000001.full.2024-01/       full snapshot after the load named 2024-01
    ratings/00000002.delta.2024-02/      only the keys changed by the next load
    ratings/00000003.delta-2.2024-03/    compacted changes of all loads from version 2 onward
"""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from podium.sources import filesystem

RowFilter = Callable[[DataFrame], DataFrame]

# Tombstone flag: a boolean column with this name marks a key as deleted in a `KeyedTable`.
DELETED_COL = "_deleted"

_VERSION_GLOB = "[0-9]" * 8 + ".{full,delta*}.*"


class _Version(NamedTuple):
    number: int
    kind: str
    load: str
    path: str

    @classmethod
    def at(cls, path: str) -> "_Version":
        path = path.removesuffix("/_SUCCESS")
        number, kind, load = path.rpartition("/")[2].split(".", 2)
        return cls(int(number), kind, load, path)

    @property
    def first(self) -> int:
        """The number of the earliest version whose rows this version includes."""
        return (
            0
            if self.kind == "full"
            else int(self.kind.partition("-")[2] or self.number)
        )


def _get_active_versions(versions: Sequence[_Version]) -> list[_Version]:
    """Return the versions that have not been superseded by a later one."""
    active_versions = []
    for version in reversed(versions):
        if not active_versions or version.number < active_versions[-1].first:
            active_versions.append(version)
    return active_versions[::-1]


def _merge_by_key(
    df: DataFrame, keys: Sequence[str], merge_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate by key, saving the expressions as column metadata so readers need only the path."""
    agg_cols = [
        F.expr(expr).alias(name, metadata={"fold": expr})
        for name, expr in merge_exprs.items()
    ]
    return df.groupBy(*keys).agg(*agg_cols)


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED_COL)) if DELETED_COL in df.columns else df


def sum_aggregates(*columns: str) -> dict[str, str]:
    """Build `KeyedTable` merge expressions that sum the given columns."""
    return {column: f"sum({column})" for column in columns}


def last_by_aggregates(order_by: Sequence[str], *columns: str) -> dict[str, str]:
    """Build `KeyedTable` merge expressions that keep the last row according to `order_by`."""
    struct_fields = [*order_by, *columns]
    return {
        column: f"max(struct({', '.join(struct_fields)})).{column}"
        for column in struct_fields
    }


class StoredTable:
    """A table that is overwritten in full. Its `read` method can also read a `KeyedTable`.

    If `keep_history` is False, versions written by this instance are deleted once they have been
    superseded twice, so that a stream does not fill the disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        keep_history: bool = True,
    ):
        self.spark = spark
        self.path = path
        self._file_format = file_format
        self._keep_history = keep_history
        self._schema: StructType | None = None
        self._written: list[_Version] = []

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [version.load for version in self._finished()]

    def replace(
        self, df: DataFrame, load: str = "all", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored data."""
        return self._scan([self._write(df, "full", load, partition_by)])

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Read the current snapshot, applying `row_filter` before rows are merged by key."""
        versions = self._current()
        if not versions:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        df = self._scan(versions, row_filter)
        if len(versions) > 1:
            merge_exprs = {
                c.name: c.metadata["fold"] for c in df.schema if "fold" in c.metadata
            }
            df = _merge_by_key(
                df,
                [name for name in df.columns if name not in merge_exprs],
                merge_exprs,
            )
        return _drop_deleted_rows(df).drop(DELETED_COL)

    def _finished(self) -> list[_Version]:
        markers = filesystem.glob(self.spark, f"{self.path}/{_VERSION_GLOB}/_SUCCESS")
        return [_Version.at(marker) for marker in markers]

    def _current(self) -> list[_Version]:
        return _get_active_versions(self._finished())

    def _scan(
        self, versions: Sequence[_Version], row_filter: RowFilter | None = None
    ) -> DataFrame:
        paths = [version.path for version in versions]
        df = self.spark.read.load(paths, self._file_format, self._schema)
        return row_filter(df) if row_filter else df

    def _write(
        self, df: DataFrame, kind: str, load: str, partition_by: Sequence[str] = ()
    ) -> _Version:
        if not re.fullmatch(r"[\w+.-]+", load):
            raise ValueError(
                f"a load is named with letters, digits and _+.- only, not {load!r}"
            )
        version_dirs = filesystem.glob(self.spark, f"{self.path}/{_VERSION_GLOB}")
        number = _Version.at(version_dirs[-1]).number + 1 if version_dirs else 1
        version = _Version.at(f"{self.path}/{number:08d}.{kind}.{load}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).save(version.path, self._file_format)
        self._schema = df.schema
        if not self._keep_history:
            self._written.append(version)
            self._remove_outdated()
        return version

    def _remove_outdated(self) -> None:
        """Delete superseded versions, retaining the previous snapshot for in-flight readers."""
        *older_versions, latest = self._written
        if latest.first < latest.number:
            previous_snapshot = _get_active_versions(older_versions)
            for version in sorted(set(older_versions) - set(previous_snapshot)):
                filesystem.remove(self.spark, version.path)
            self._written = [*previous_snapshot, latest]


class KeyedTable(StoredTable):
    """A table with one row per key, into which loads are upserted exactly once.

    `merge_exprs` maps each non-key column to a SQL aggregate, such as `sum(points)`, whose result
    must not depend on how rows are split into loads. Up to `max_deltas` consecutive loads store
    only their own keys and are merged on read. The next load compacts them, skipping versions that
    are much larger than all later ones combined, so each row is rewritten only O(log n) times.
    Files are sorted on the `sorted_by` columns so that reads filtering on them skip most data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_exprs: Mapping[str, str],
        sorted_by: Sequence[str] = (),
        max_deltas: int = 0,
        keep_history: bool = True,
    ):
        super().__init__(spark, path, keep_history=keep_history)
        self._keys = keys
        self._folds = merge_exprs
        self._sorted_by = sorted_by
        self._max_deltas = max_deltas

    def upsert(self, load: str, df: DataFrame) -> bool:
        """Merge `df` into the table; do nothing and return False if the load is already applied."""
        if load in self.loads():
            return False
        versions = self._current()
        num_retained = self._versions_to_keep(versions)
        if not num_retained:
            kind, df = "full", self.preview(df)
        else:
            kind = (
                f"delta-{versions[num_retained].number}"
                if versions[num_retained:]
                else "delta"
            )
            df = self._merged(versions[num_retained:], df)
        if self._sorted_by:
            df = df.sortWithinPartitions(*self._sorted_by)
        self._write(df, kind, load)
        return True

    def clear(self, load: str) -> None:
        """Truncate an existing table by writing an empty snapshot."""
        self._write(self._scan(self._current()).limit(0), "full", load)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table; before the first load, derive an empty result from `template_df`."""
        return self.read() if self.loads() else self._folded(template_df.limit(0))

    def preview(self, df: DataFrame, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the result of upserting `df` without writing; `row_filter` limits stored rows."""
        return _drop_deleted_rows(self._merged(self._current(), df, row_filter))

    def _versions_to_keep(self, versions: Sequence[_Version]) -> int:
        if len(versions) <= self._max_deltas:
            return len(versions)
        sizes = [filesystem.size(self.spark, version.path) for version in versions]
        num_retained = 0
        while num_retained < self._max_deltas // 2 and sizes[num_retained] > 2 * sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        return num_retained

    def _merged(
        self,
        versions: Sequence[_Version],
        df: DataFrame,
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        df = self._folded(df)
        return (
            self._folded(self._scan(versions, row_filter).unionByName(df))
            if versions
            else df
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return _merge_by_key(df, self._keys, self._folds)


class PartitionedTable:
    """A table partitioned by an integer column and overwritten one partition at a time."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self.spark = spark
        self.path = path
        self._column = partition_col

    def replace(self, partition_value: int, df: DataFrame) -> DataFrame:
        """Overwrite one partition with `df` and return the stored data."""
        partition = StoredTable(
            self.spark, f"{self.path}/{self._column}={partition_value:d}"
        )
        return partition.replace(df.drop(self._column))

    def exists(self) -> bool:
        """Return whether any partition has been committed."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read all partitions; filtering on the partition column enables partition pruning."""
        paths = self._current()
        if not paths:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return self.spark.read.option("basePath", self.path).parquet(*paths)

    def _current(self) -> list[str]:
        pattern = f"{self.path}/{self._column}=*/{_VERSION_GLOB}/_SUCCESS"
        paths = [
            _Version.at(marker).path for marker in filesystem.glob(self.spark, pattern)
        ]
        return list({path.rpartition("/")[0]: path for path in paths}.values())


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of any job output table. Reports are returned as JSON lines."""
    if filesystem.count(spark, f"{path}/{_VERSION_GLOB}"):
        is_report = filesystem.count(spark, f"{path}/{_VERSION_GLOB}/*.{{json,txt}}")
        return StoredTable(spark, path, "text" if is_report else "parquet").read()
    if partitions := filesystem.glob(spark, f"{path}/*=*/{_VERSION_GLOB}"):
        partition_col = partitions[0].split("/")[-2].partition("=")[0]
        return PartitionedTable(spark, path, partition_col).read()
    return spark.read.parquet(path)
