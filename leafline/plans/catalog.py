"""Queries on the publisher's catalogs and on the mirror."""

from pyspark.sql import DataFrame, SparkSession

from leafline.jobs import sync
from leafline.operators import manifest
from leafline.operators.catalog import list_assets, summarise_crawls
from leafline.operators.page_walk import walk_pages
from leafline.operators.search import execute_searches
from leafline.plans.common import load_pages, resolve_output_dir, scan_pages
from leafline.sources.inputs import read_input
from leafline.sources.tables import replace_table


def catalog_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map every listed Parquet file to its mirror path and decide whether to download it."""
    stored_files = read_input(spark, data_dir, "stored_files")
    plan = sync.plan_sync(
        load_pages(spark, data_dir), stored_files, resolve_output_dir(spark, output)
    )
    return plan.manifest.drop("listed")


def sync_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which files were downloaded before a failure and which the next run must fetch."""
    output = resolve_output_dir(spark, output)
    stored_files = read_input(spark, data_dir, "stored_files")
    errors = read_input(spark, data_dir, "download_errors")
    plan = sync.plan_sync(load_pages(spark, data_dir), stored_files, output)
    return sync.plan_restart(
        sync.record_progress(plan.downloads, stored_files, errors, output)
    )


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of feature searches by timestamp or time range."""
    searches = read_input(spark, data_dir, "catalog_searches")
    return execute_searches(searches, load_pages(spark, data_dir))


def catalog_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count and next-page URL of each ingested page."""
    return scan_pages(spark, data_dir).selectExpr(
        "page_id",
        "crawl_id",
        "is_readable",
        "if(is_readable, zeroifnull(array_size(features)), null) as n_features",
        "next_href",
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each crawl: what it fetched, what failed and whether the sync can use it."""
    return summarise_crawls(scan_pages(spark, data_dir))


def catalog_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each crawl's pagination links and report how the chain terminates."""
    return walk_pages(scan_pages(spark, data_dir))


def catalog_asset_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten all readable pages and write a table of their assets, covering all media types."""
    index = list_assets(scan_pages(spark, data_dir)).selectExpr(
        "page_id",
        "feature_no",
        "asset_no",
        "item_id",
        "date(item_time) as item_date",
        "asset_key",
        "media_type",
        "href",
        "file_name",
    )
    return replace_table(index, f"{resolve_output_dir(spark, output)}/asset_index")


def catalog_target_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads that are lost because different URLs collide on the same mirror path."""
    return manifest.lost_addresses(load_pages(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a catalog added, removed or moved between complete crawls."""
    return manifest.changes_between_crawls(load_pages(spark, data_dir))


def mirror_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mirror with the latest listings to find missing, empty and orphaned files."""
    stored_files = read_input(spark, data_dir, "stored_files")
    return manifest.reconcile(load_pages(spark, data_dir), stored_files)
