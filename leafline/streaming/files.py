"""Streaming ingestion for the mirror: download queue, current files and deduplicated readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leafline.functions.files import is_current_file
from leafline.functions.health import has_sufficient_availability
from leafline.operators.catalog import parquet_listings, parse_pages, unreadable_pages
from leafline.operators.joins import null_safe_join
from leafline.operators.revisions import get_latest_versions
from leafline.sources.batched_tables import AppendTable, KeyedTable
from leafline.sources.inputs import READING_COLUMNS, SCHEMAS
from leafline.sources.pruning import build_date_filter, build_pushdown_filter
from leafline.sources.scratch import frees_its_steps, materialize
from leafline.streaming.job import StreamJob


class FetchQueue(StreamJob):
    """Appends to ``queue`` each missing dated file once, and each current file once per crawl."""

    source = "catalog_pages"
    arrival = "fetched_at"
    needs_order = True

    def __init__(self, spark: SparkSession, output: str, stored_files: DataFrame):
        super().__init__(spark, output)
        self.stored_files = stored_files
        self.queue = AppendTable(
            spark,
            f"{output}/queue",
            "target_path string, crawl_id bigint, page_id bigint, is_current boolean",
            cluster_by=["target_path"],
        )
        self.set_aside = AppendTable(
            spark,
            f"{output}/set_aside",
            "page_id bigint, crawl_id bigint, request_url string, http_status int, reason string",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"queue": self.each_batch(stream_df, self.enqueue)}

    @frees_its_steps
    def enqueue(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enqueue the newly listed files in a micro-batch of catalog pages."""
        if self.queue.last_batch() == batch_id:
            # Already committed before a restart. The mirror may have changed, so do not recompute.
            return
        # Deduplicate current files within each crawl, and dated files across all crawls.
        scope = F.when(is_current_file("target_path"), F.col("crawl_id")).alias("scope")
        stored = self.stored_files.selectExpr(
            "file_path as target_path", "bigint(null) as scope"
        )
        known = (
            self.queue.read(before=batch_id)
            .select("target_path", scope)
            .unionByName(stored)
        )
        # Caching would keep the input files' partitioning, with each partition many times larger.
        pages = materialize(parse_pages(batch_df))
        self.set_aside.append(unreadable_pages(pages), batch_id)
        listings = (
            parquet_listings(pages)
            .filter("target_path != ''")
            .groupBy("target_path", scope)
            .agg(F.min(F.struct("listed", "crawl_id")).alias("first"))
        )
        known = known.filter(build_pushdown_filter(listings, "target_path"))
        new_files = null_safe_join(
            listings, known, known.columns, "left_anti"
        ).selectExpr(
            "target_path",
            "first.crawl_id",
            "first.listed.page_id",
            "scope is not null as is_current",
        )
        self.queue.append(new_files, batch_id)

    def tables(self) -> list[AppendTable]:
        return [self.queue, self.set_aside]

    def result(self) -> DataFrame:
        """Return the queue, excluding dated files that were mirrored after being enqueued."""
        stored = self.stored_files.selectExpr(
            "file_path as target_path", "false as is_current"
        )
        return null_safe_join(self.queue.read(), stored, stored.columns, "left_anti")


class CurrentFiles(StreamJob):
    """Maintains the latest version of each current file in ``files``, for any arrival order."""

    source = "current_fetches"
    arrival = "fetched_at"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.files = KeyedTable(
            spark,
            f"{output}/files",
            SCHEMAS[self.source],
            ["file_name"],
            cluster_by=["file_name"],
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"files": self.each_batch(stream_df, self.keep_newest)}

    def keep_newest(self, fetches: DataFrame, batch_id: int) -> None:
        """Upsert the latest versions across stored and new rows, as a version may span batches."""
        stored = self.files.read(
            before=batch_id, among=fetches.select("file_name").distinct()
        )
        self.files.upsert(get_latest_versions(stored.unionByName(fetches)), batch_id)

    def tables(self) -> list[AppendTable]:
        return [self.files]

    def result(self) -> DataFrame:
        return self.files.read()


class ReadingDeduplicator(StreamJob):
    """Appends each distinct reading to ``readings`` once, however late its duplicates arrive.

    A streaming ``dropDuplicates`` would keep a second copy of the table as state, and would shuffle
    all duplicates of a row to one task without partial aggregation.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "collection string, region_nr bigint, obs_time timestamp_ntz, vhi_mean double,"
            " availability_percentage double, date date"
        )
        self.readings = AppendTable(
            spark, f"{output}/readings", schema, cluster_by=["date"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        readings = stream_df.select(
            *READING_COLUMNS, F.col("obs_time").cast("date").alias("date")
        )
        return {"readings": self.each_batch(readings, self.append_new)}

    def append_new(self, readings: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and append the readings that are not already in the table."""
        stored = self.readings.read(before=batch_id).filter(build_date_filter(readings))
        new_readings = (
            readings.withColumn("is_new", F.lit(True))
            .unionByName(stored.withColumn("is_new", F.lit(False)))
            .groupBy(*readings.columns)
            .agg(F.every("is_new").alias("is_new"))
            .filter("is_new")
        )
        self.readings.append(new_readings, batch_id)

    def tables(self) -> list[AppendTable]:
        return [self.readings]

    def result(self) -> DataFrame:
        """Return counts of the stored readings per collection and date."""
        daily_groups = self.readings.read().groupBy("collection", "date")
        return daily_groups.agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("region_nr").alias("n_regions"),
            F.count_if(has_sufficient_availability()).alias("n_usable"),
        )
