"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

_READING_SCHEMA = (
    "file_name string, collection string, region_nr bigint, obs_time timestamp_ntz,"
    " vhi_mean double, availability_percentage double"
)

SCHEMAS = {
    "observations": f"{_READING_SCHEMA}, published_at timestamp_ntz",
    "current_fetches": f"fetch_id bigint, {_READING_SCHEMA}, fetched_at timestamp_ntz",
    "text_observations": (
        "file_name string, collection string, region_nr string, obs_time string,"
        " vhi_mean string, availability_percentage string"
    ),
    "catalog_pages": (
        "page_id bigint, crawl_id bigint, catalog_name string, request_url string,"
        " fetched_at timestamp_ntz, http_status int, body string"
    ),
    "catalog_searches": (
        "search_id bigint, catalog_name string, datetime_arg string, params_json string"
    ),
    "stored_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "download_errors": "href string, failed_at timestamp_ntz, http_status int",
    "region_tiles": "region_nr bigint, region_name string, tile_row bigint, tile_col bigint",
    "layout_lines": "layout_file string, line_no bigint, line_text string",
}

# An observation's data columns, excluding source file metadata.
READING_COLUMNS = (
    "collection",
    "region_nr",
    "obs_time",
    "vhi_mean",
    "availability_percentage",
)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema declared for ``table_name``."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    # An explicit schema silently reads missing columns as null, so check one Parquet footer first.
    file_columns = {column.lower() for column in spark.read.parquet(path).columns}
    missing_columns = [column for column in df.columns if column not in file_columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<table_name>.parquet``."""
    return read_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)
