"""Read and write web pages as Zstandard WARC archives. Each task streams its own archives."""

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leafline.llm.tasks import SLICE_BYTES, Batches, map_slices
from leafline.llm.warc_format import (
    CorruptArchiveError,
    check_digest,
    format_record,
    parse_record,
    read_frames,
    write_frames,
)
from leafline.operators.joins import null_safe_join
from leafline.sources.filesystem import get_fs_and_path
from leafline.sources.scratch import materialize
from leafline.sources.stores import creating, open_stream

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_PAGE_URN = "urn:page:"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    stores the payload and the others become revisit records. Returns each archive's ``path`` and
    ``n_records``. An archive appears at its final path only once complete, and a retried task
    overwrites its own output.

    A null html becomes an empty payload and a null url defaults to the page's URN. Rows that share
    the smallest id or have a null id are all written as responses. Other columns are ignored, and
    empty input produces no archives.
    """
    fs, output_path = get_fs_and_path(pages.sparkSession, output_dir)
    if fs.exists(output_path):
        raise FileExistsError(f"{output_dir} exists already")
    fs.mkdirs(output_path)
    output_dir = fs.resolvePath(output_path).toString()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("page_id").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Batches) -> Batches:
        records = (
            _format_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first_record := next(records, None):
            path = f"{output_dir}/part-{TaskContext.get().partitionId():05d}{SUFFIX}"
            with creating(path) as sink:
                n_records = write_frames(sink, chain([first_record], records))
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    joined_df = null_safe_join(pages, originals, ["digest"], "left")
    return materialize(
        map_slices(joined_df, "payload", write_partition, "path string, n_records long")
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every archive under ``input_dir``."""
    files = spark.read.load(
        input_dir,
        format="binaryFile",
        pathGlobFilter=f"*{SUFFIX}",
        recursiveFileLookup=True,
    )
    return files.select("path")


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archive at each ``path`` into ``RECORD_SCHEMA`` rows, using bounded memory.

    Validates frame checksums, the version line, mandatory fields, lengths and digests. A failure
    raises if ``strict``. Otherwise it produces a row with ``error`` set, and reading resumes at the
    next record after a corrupt record, or at the next archive after a corrupt frame. Revisit
    records have a null ``payload``.
    """

    def read_partition(batches: Batches) -> Batches:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(_read_archive, paths)):
            if strict and "error" in row:
                raise CorruptArchiveError(
                    "{path}, byte {offset}: {error}".format(**row)
                )
            rows.append(row)
            buffered_bytes += row.get("length", 0) + len(row.get("payload") or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    paths = archives.select("path").dropna()
    return paths.repartition(max(1, paths.count())).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the ``page_id`` and metadata of each ``write_archives`` record, resolving revisits.

    ``payload_bytes`` and ``payload_digest`` describe the stored payload. A revisit takes them from
    the response it ``refers_to``; they are null if that response is missing.
    """

    def extract_page_id(record_id_col: str):
        return F.regexp_extract(record_id_col, f"^<{_PAGE_URN}(-?[0-9]+):", 1).try_cast(
            "long"
        )

    metadata = materialize(
        records.select(
            extract_page_id("record_id").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            extract_page_id("refers_to_id").alias("refers_to"),
            F.coalesce("refers_to_id", "record_id").alias("holder"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = metadata.where("record_type = 'response'")
    revisits = null_safe_join(
        metadata.where("record_type = 'revisit'").drop(*payload_cols),
        responses.select("holder", *payload_cols).distinct(),
        ["holder"],
        "left",
    )
    return responses.unionByName(revisits).drop("holder")


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> bytes:
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{page_id}:{digest[:16]}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            url or f"{_PAGE_URN}{page_id}", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            f"<{_PAGE_URN}{original_id}:{digest[:16]}>" if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _read_archive(location: str) -> Iterator[dict]:
    next_offset = 0
    with open_stream(location) as source:
        try:
            for offset, length, content in read_frames(source):
                yield {
                    "path": location,
                    "offset": offset,
                    "length": length,
                } | _record_to_row(content)
                next_offset = offset + length
        except CorruptArchiveError as error:
            yield {"path": location, "offset": next_offset, "error": str(error)}


def _record_to_row(record: bytes) -> dict:
    try:
        fields, payload = parse_record(record)
        if fields["warc-type"] == "revisit":
            payload = None
        else:
            if fields.get("content-type", "").startswith("application/http"):
                payload = payload.partition(b"\r\n\r\n")[2]
            check_digest(fields.get("warc-payload-digest"), payload)
    except CorruptArchiveError as error:
        return {"error": str(error)}
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": payload,
    }
