"""Incremental updates to a stored timeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.domain import PASS_KEY
from leafline.operators.joins import null_safe_join
from leafline.operators.revisions import get_latest_versions
from leafline.operators.timeline import filter_usable_readings, with_calendar
from leafline.sources.batched_tables import KeyedTable
from leafline.sources.pruning import build_date_filter
from leafline.sources.scratch import materialize
from leafline.sources.timeline_store import PASS_SCHEMA, updatable_timeline

# Partial aggregates that let later loads update a pass's mean. Each entry is
# (data type, per-reading expression, aggregate function).
_AGGREGATES = {
    "vhi_sum": ("double", "vhi_mean", F.sum),
    "n_values": ("bigint", "bigint(vhi_mean is not null)", F.sum),
    "n_rows": ("bigint", "1L", F.sum),
    "updated_at": ("timestamp_ntz", "published_at", F.max),
}
_AGGREGATE_FIELDS = [f"{name} {dtype}" for name, (dtype, _, _) in _AGGREGATES.items()]


def _compute_contributions(
    observations: DataFrame, keys: Sequence[str] = PASS_KEY
) -> DataFrame:
    exprs = (f"{expr} as {name}" for name, (_, expr, _) in _AGGREGATES.items())
    return filter_usable_readings(observations).selectExpr(*keys, *exprs)


def _aggregate_contributions(
    contributions: DataFrame, *extra_aggs: str, keys: Sequence[str] = PASS_KEY
) -> DataFrame:
    aggs = (
        agg_func(name).alias(name) for name, (_, _, agg_func) in _AGGREGATES.items()
    )
    passes = contributions.groupBy(*keys).agg(*aggs, *map(F.expr, extra_aggs))
    return with_calendar(passes).withColumn("vhi", F.try_divide("vhi_sum", "n_values"))


class IncrementalTimeline:
    """A stored timeline updated by numbered incremental loads.

    Each load is computed against the table snapshot preceding its number and writes only the
    affected passes. Replaying a complete or partial load is idempotent; reusing a load number with
    different rows raises ``InputChangedError``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = updatable_timeline(
            spark, path, *_AGGREGATE_FIELDS, "old_vhi double"
        )

    def create(self, observations: DataFrame) -> None:
        """Store the timeline of ``observations`` as load 0."""
        self.table.store(
            _aggregate_contributions(
                _compute_contributions(observations), "double(null) as old_vhi"
            ),
            batch=0,
        )

    def merge_load(self, observations: DataFrame, load_no: int) -> DataFrame:
        """Merge newly published rows, including late-arriving data; return the changed passes."""
        incoming = _compute_contributions(observations).withColumn(
            "is_new", F.lit(True)
        )
        existing = self.table.read(
            before=load_no, where=build_date_filter(with_calendar(incoming))
        )
        existing = existing.selectExpr(
            *PASS_KEY, *_AGGREGATES, "false as is_new", "vhi"
        )
        passes = _aggregate_contributions(
            incoming.unionByName(existing, allowMissingColumns=True),
            "bool_or(is_new) as is_touched",
            "if(every(is_new), 'insert', 'update') as change",
            "max(vhi) as old_vhi",
        )
        return _apply(self.table, passes.filter("is_touched"), load_no)


class RevisableTimeline:
    """A stored timeline whose source files can be replaced by newer downloads in numbered loads.

    Two auxiliary tables alongside ``timeline`` let a load read only the affected dates:
    ``contributions`` holds partial aggregates per file and pass, clustered by date, and
    ``file_dates`` maps each file to the dates it contains.
    """

    _KEYS = ("file_name", *PASS_KEY)

    def __init__(self, spark: SparkSession, output: str):
        self.table = IncrementalTimeline(spark, f"{output}/timeline").table
        self.contributions = KeyedTable(
            spark,
            f"{output}/contributions",
            ", ".join(
                ["file_name string", PASS_SCHEMA, "date date", *_AGGREGATE_FIELDS]
            ),
            key=["file_name", "date"],
            cluster_by=["date"],
        )
        self.file_dates = KeyedTable(
            spark,
            f"{output}/file_dates",
            "file_name string, date date",
            key=["file_name"],
        )

    def create(self, observations: DataFrame) -> None:
        """Store the timeline of ``observations`` as load 0."""
        self.contributions.store(self._by_file(observations), batch=0)
        contributions = self.contributions.read(before=1)
        self.file_dates.store(
            contributions.select("file_name", "date").distinct(), batch=0
        )
        self.table.store(
            _aggregate_contributions(contributions, "double(null) as old_vhi"), batch=0
        )

    def apply_downloads(self, downloads: DataFrame, load_no: int) -> DataFrame:
        """Replace each file's data with its latest download and return the changed passes.

        Affected passes are fully re-aggregated, because a NaN cannot be subtracted from a sum.
        """
        versions = materialize(get_latest_versions(downloads))
        file_names = versions.select("file_name").distinct()
        incoming = materialize(
            self._by_file(versions.withColumnRenamed("fetched_at", "published_at"))
        )
        new_dates = incoming.select("file_name", "date").distinct()
        old_dates = materialize(self.file_dates.read(before=load_no, among=file_names))
        existing = self.contributions.read(
            load_no, where=build_date_filter(old_dates.union(new_dates))
        )

        replaced_files = file_names.withColumn("fate", F.lit("removed"))
        tagged = null_safe_join(existing, replaced_files, ["file_name"], "left").fillna(
            "kept", ["fate"]
        )
        tagged = tagged.unionByName(incoming.withColumn("fate", F.lit("added")))
        new_exprs = (
            f"if(fate != 'removed', {name}, null) as {name}" for name in _AGGREGATES
        )
        old_exprs = (
            f"if(fate != 'added', {name}, null) as old_{name}" for name in _AGGREGATES
        )
        passes = _aggregate_contributions(
            tagged.selectExpr(*PASS_KEY, "fate", *new_exprs, *old_exprs),
            "try_divide(sum(old_vhi_sum), sum(old_n_values)) as old_vhi",
            "any(fate != 'kept') as is_touched",
            "case when every(fate = 'added') then 'insert'"
            " when every(fate = 'removed') then 'delete' else 'update' end as change",
        )
        self.contributions.upsert(incoming, load_no, deleted=old_dates)
        self.file_dates.upsert(new_dates, load_no, deleted=file_names)
        return _apply(self.table, passes.filter("is_touched"), load_no)

    def _by_file(self, observations: DataFrame) -> DataFrame:
        totals = _aggregate_contributions(
            _compute_contributions(observations, self._KEYS), keys=self._KEYS
        )
        return totals.select(*self.contributions.columns)


def _apply(table: KeyedTable, changes: DataFrame, load_no: int) -> DataFrame:
    table.apply(changes, load_no)
    return table.changes(load_no).select(*PASS_KEY, "change", "old_vhi", "vhi")
