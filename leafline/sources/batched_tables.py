"""Parquet tables written incrementally in batches.

Each numbered batch writes only to its own directory, so write cost scales with the size of the
change rather than the table. Committed batches are immutable. A partially written batch has no
``_SUCCESS`` marker and is ignored until it is rewritten. Consecutive batches can be compacted into
a new directory, which readers then scan instead.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafline.operators.comparing import dataframes_approx_equal
from leafline.operators.joins import null_safe_join_condition, null_safe_join
from leafline.session import TASK_BYTES, estimate_shuffle_partitions
from leafline.sources.filesystem import (
    is_write_complete,
    glob_paths,
    get_directory_size,
)
from leafline.sources.pruning import build_pushdown_filter
from leafline.sources.tables import replace_table

# ``tidy`` keeps the number of directories scanned per read below this limit.
MAX_OPEN_FOLDERS = 8


class InputChangedError(Exception):
    """Raised when a rerun's input differs from the input that produced its stored results."""


class _BatchDirectory(NamedTuple):
    """A snapshot ('full'), a single batch ('changes') or a compacted range ('since-<first>')."""

    kind: str
    batch: int

    @property
    def first(self) -> float:
        if self.kind == "full":
            return float("-inf")
        return (
            self.batch
            if self.kind == "changes"
            else int(self.kind.removeprefix("since-"))
        )


class AppendTable:
    """An append-only table. ``cluster_by`` sorts rows within files to enable data skipping."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self.cluster_by = list(cluster_by)

    def append(self, df: DataFrame, batch: int) -> None:
        """Append ``df`` as batch number ``batch``."""
        self._write(df.select(*self.columns), "changes", batch)

    def store(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as a full snapshot of the table at batch number ``batch``."""
        self._write(df.select(*self.columns), "full", batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before batch number ``before``."""
        return self._scan(self._folders(before)).select(*self.columns)

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch number, or None if there is none."""
        return max((folder.batch for folder in self._folders(before)), default=None)

    def size(self) -> int:
        """Return the total size in bytes of the directories that a read scans."""
        return sum(self._sizes(self._folders(None)))

    def compact(self) -> None:
        """Compact all batches into one snapshot, so that reads skip the older directories."""
        folders = self._folders(None)
        if folders and folders[-1].kind != "full":
            self.store(self._clustered(self.read()), folders[-1].batch)

    def tidy(self) -> None:
        """Compact the latest directories once a read would scan ``MAX_OPEN_FOLDERS`` or more.

        To limit write amplification on large tables, an older directory is included only if it
        is at most twice the combined size of the newer ones.
        """
        folders = self._folders(None)
        if len(folders) < MAX_OPEN_FOLDERS:
            return
        sizes = self._sizes(folders)
        start = len(folders) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start:
            df = self._clustered(self._net_changes(folders[start:]))
            self._write(df, f"since-{folders[start].first}", folders[-1].batch)
        else:
            self.compact()

    def _net_changes(self, folders: list[_BatchDirectory]) -> DataFrame:
        return self._scan(folders).select(*self.columns)

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.cluster_by) if self.cluster_by else df.hint("rebalance")

    def _write(self, df: DataFrame, kind: str, batch: int) -> None:
        folder = _BatchDirectory(kind, batch)
        if is_write_complete(self.spark, self._location(folder)):
            if dataframes_approx_equal(df, self._scan([folder]).select(*df.columns)):
                return
            raise InputChangedError(
                f"Batch {batch} of {self.path} was made from other input. Add new rows under a"
                " higher number, or start afresh in another folder."
            )
        latest = self.last_batch()
        if latest is not None and (
            batch < latest or (batch == latest and kind == "changes")
        ):
            raise ValueError(
                f"{self.path} is at batch {latest}; a new batch needs a higher number"
            )
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.cluster_by)
        replace_table(df, self._location(folder))

    def _location(self, folder: _BatchDirectory) -> str:
        return f"{self.path}/{folder.kind}/batch={folder.batch}"

    def _sizes(self, folders: list[_BatchDirectory]) -> list[int]:
        return [
            get_directory_size(self.spark, self._location(folder)) for folder in folders
        ]

    def _folders(self, before: int | None) -> list[_BatchDirectory]:
        """Return the minimal set of committed directories covering the table, oldest first."""
        markers = (
            name.split("/")
            for name in glob_paths(self.spark, self.path, "*/batch=*/_SUCCESS")
        )
        committed = [
            _BatchDirectory(kind, int(name.removeprefix("batch=")))
            for kind, name, _ in markers
        ]
        selected = []
        limit = float("inf") if before is None else before
        for folder in sorted(
            committed, key=lambda folder: (-folder.batch, folder.first)
        ):
            if folder.batch < limit:
                selected.append(folder)
                limit = folder.first
        return selected[::-1]

    def _scan(self, folders: list[_BatchDirectory]) -> DataFrame:
        schema = StructType(
            [*self.schema, *StructType.fromDDL("change string, batch bigint")]
        )
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/{kind}")
            .parquet(
                *(self._location(folder) for folder in folders if folder.kind == kind)
            )
            for kind in dict.fromkeys(folder.kind for folder in folders)
        ]
        if not scans:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return reduce(DataFrame.unionByName, scans)


class KeyedTable(AppendTable):
    """A table whose batches replace or delete all rows for a key. Key matching is null-safe.

    ``one_row_per_key`` declares that there is no key skew, so large reads can repartition by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        cluster_by: Sequence[str] = (),
        one_row_per_key: bool = False,
    ):
        super().__init__(spark, path, schema, cluster_by)
        self.key = list(key)
        self.one_row_per_key = one_row_per_key

    def upsert(
        self, df: DataFrame, batch: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete any keys in ``deleted`` that are not in ``df``."""
        changes = df.selectExpr(*self.columns, "'update' as change")
        if deleted is not None:
            tombstones = deleted.selectExpr(*self.key, "'delete' as change")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.apply(changes, batch)

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Write change records whose ``change`` is 'insert', 'update' or 'delete'.

        Use 'insert' only for new keys: reads skip the lookup of older versions for inserts.
        """
        self._write(changes.select(*self.columns, "change"), "changes", batch)

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the active rows, optionally filtered by ``where`` and semi-joined with ``among``.

        Both filters run before version resolution, so they must keep or drop all versions of a key
        together. Clustering columns present in ``among`` are pushed down as range filters.
        """
        folders = self._folders(before)
        num_partitions = (
            self._tasks_to_read(folders) if where is None and among is None else None
        )
        where = F.lit(True) if where is None else where
        for column in self.cluster_by:
            if among is not None and column in among.columns:
                where &= build_pushdown_filter(among, column)
        df = self._net_changes(folders, where, among, num_partitions)
        return df.filter("change is distinct from 'delete'").select(*self.columns)

    def changes(self, batch: int) -> DataFrame:
        """Return the change records written by one batch, including the ``change`` column."""
        return self._scan([_BatchDirectory("changes", batch)]).drop("batch")

    def _tasks_to_read(self, folders: list[_BatchDirectory]) -> int | None:
        """Return the partition count for a full read of ``folders``, or None for the default plan.

        The default plan is sufficient when the later directories are small: Spark broadcasts
        their keys and avoids shuffling the older rows.
        """
        if not self.one_row_per_key or not folders[1:]:
            return None
        sizes = self._sizes(folders)
        return (
            estimate_shuffle_partitions(self.spark, sum(sizes))
            if sum(sizes[1:]) > TASK_BYTES
            else None
        )

    def _net_changes(
        self,
        folders: list[_BatchDirectory],
        where: Column | None = None,
        among: DataFrame | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Return the rows and tombstones in ``folders`` not superseded by a later one of them."""

        def scan_filtered(subset: list[_BatchDirectory]) -> DataFrame:
            df = self._scan(subset)
            df = df if where is None else df.filter(where)
            return (
                df
                if among is None
                else null_safe_join(df, among, among.columns, "left_semi")
            )

        df = scan_filtered(folders)
        if folders[1:]:
            changes = scan_filtered(folders[1:]).filter("change != 'insert'")
            if num_partitions:
                # Struct equality treats null fields as equal. Unlike <=>, it lets the join reuse
                # the partitioning of the replaced keys and shuffle the other side to match.
                key = F.struct(*self.key)
                changes = changes.select(key.alias("replaced_key"), "batch")
                changes = changes.repartition(num_partitions, "replaced_key").hint(
                    "shuffle_hash"
                )
                same_key = key == F.col("new.replaced_key")
            else:
                changes = changes.groupBy(*self.key).agg(F.max("batch").alias("batch"))
                same_key = null_safe_join_condition("old", "new", self.key)
            is_superseded = same_key & F.expr("old.batch < new.batch")
            df = df.alias("old").join(changes.alias("new"), is_superseded, "left_anti")
        return df.select(*self.columns, "change")
