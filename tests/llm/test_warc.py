import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from leafline.llm.queries import warc_round_trip
from leafline.llm.warc import (
    describe_pages,
    list_archives,
    read_archives,
    write_archives,
)
from leafline.llm.warc_format import (
    DICTIONARY_MAGIC,
    CorruptArchiveError,
    format_record,
    parse_record,
    read_frames,
    write_frames,
)
from tests.llm.support import make_text, read_sample_rows, with_conflicting_columns
from tests.support import sample_dir

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def make_record(record_id: int) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2024",
    }
    return format_record(headers, make_text(40, record_id).encode())


def make_archive(records) -> bytes:
    sink = io.BytesIO()
    write_frames(sink, records)
    return sink.getvalue()


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def expected_rows(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    rows = []
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        is_revisit = (
            len(payload) >= 100 and page_id is not None and page_id > min(matching_ids)
        )
        type_and_reference = (
            ("revisit", min(matching_ids)) if is_revisit else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return sorted(rows, key=str)


def actual_rows(summary_df):
    return sorted(map(tuple, summary_df.select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("count", [1, 2, 300])
def test_frames_decompress_independently_with_embedded_dictionary(count):
    records = [make_record(record_id) for record_id in range(count)]
    archive = make_archive(records)
    magic, size = struct.unpack_from("<II", archive)
    assert magic == DICTIONARY_MAGIC
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    frames = list(read_frames(io.BytesIO(archive)))
    assert [frame.content for frame in frames] == records
    last_frame = archive[frames[-1].offset :]
    assert len(last_frame) == frames[-1].length
    assert (
        zstandard.ZstdDecompressor(dict_data=dictionary).decompress(last_frame)
        == records[-1]
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(last_frame)


def test_reads_archives_with_extension_frames_and_uncompressed_or_no_dictionary():
    records = [make_record(record_id) for record_id in range(50)]
    dictionary = zstandard.train_dictionary(2048, records)
    dictionary_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    for prefix, dict_data in ((dictionary_frame, dictionary), (b"", None)):
        frames = map(zstandard.ZstdCompressor(dict_data=dict_data).compress, records)
        archive = prefix + extension_frame.join(frames)
        assert [frame.content for frame in read_frames(io.BytesIO(archive))] == records


# These records and archives are intentionally corrupted.
@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"WARC/1.1", b"WARC/9.9", "no WARC header"),
        (b"WARC-Date: ", b"WARC-Date ", "without a colon"),
        (b"WARC-Date", b"Other", "no warc-date"),
        (b"Content-Length: ", b"Content-Length: 1", "does not fit"),
        (b"Content-Length: ", b"Content-Length: -", "does not fit"),
        (b"sha256:", b"sha256:0", "wrong sha256"),
    ],
)
def test_rejects_malformed_records(old, new, fault):
    with pytest.raises(CorruptArchiveError, match=fault):
        parse_record(make_record(1).replace(old, new))


def test_corruption_is_reported_by_offset_or_raises_in_strict_mode(spark, tmp_path):
    archive = make_archive(
        [make_record(1), make_record(2) + make_record(3), make_record(4)]
    )
    (tmp_path / "two in one.warc.zst").write_bytes(archive)
    (tmp_path / "cut.warc.zst").write_bytes(
        make_archive([make_record(1), make_record(2)])[:-5]
    )
    (tmp_path / "flipped.warc.zst").write_bytes(
        make_archive([make_record(1)])[:-4] + b"oops"
    )
    archives_df = list_archives(spark, str(tmp_path))
    rows = read_archives(archives_df, strict=False).orderBy("path", "offset").collect()
    assert [row.error is None for row in rows] == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]
    assert rows[-1].payload == make_text(40, 4).encode()
    with pytest.raises(PythonException, match="warc.zst, byte"):
        read_archives(archives_df).collect()


def test_edge_case_pages_round_trip(spark, tmp_path, many_partitions):
    nested_record = "\r\n\r\n" + make_record(1).decode()
    pages = [
        *((i, f"http://example.org/{i}", "é" * 50) for i in (9, -3, 5, -3, None)),
        *((i, None, "x" * 99) for i in (10, 11)),
        (12, "http://example.org/ä b\r\nWARC-Type: revisit", None),
        (13, "", ""),
        (14, "u", nested_record),
        (15, "u", make_text(400_000, 1)),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, pages), "payload", "digest", "original_id"
    )
    output_dir = str(tmp_path / "new folder")
    assert sum(
        row.n_records for row in write_archives(pages_df, output_dir).collect()
    ) == len(pages)
    records_df = read_archives(list_archives(spark, output_dir))
    assert actual_rows(describe_pages(records_df)) == expected_rows(pages)
    assert nested_record.encode() in {row.payload for row in records_df.collect()}
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
    assert describe_pages(read_archives(archives_df)).collect() == []


def test_sample_data_round_trips(spark):
    pages = [tuple(page.values()) for page in read_sample_rows("pages")]
    summary_df = warc_round_trip(spark, sample_dir("sf0.01"))
    assert tuple(summary_df.columns) == COLUMNS
    assert actual_rows(summary_df) == expected_rows(pages)
