"""Cross-document substring deduplication using content-defined chunking.

A gear rolling hash runs over each text. A chunk starts at every word whose hash is the minimum of
some window of ``max_chunk_words`` words, so boundaries depend only on local content and are stable
when an insertion shifts a passage. Short chunks repeat by chance in any large corpus, so each
chunk's digest also covers the following chunks until it spans at least ``min_words`` words. A
chunk is removed if a document with a smaller id has the same digest.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.llm.arrays import (
    byte_to_char_offsets,
    enumerate_groups,
    flatten_to_bytes,
    is_ascii_whitespace,
    splitmix64,
    counts_to_offsets,
    find_word_spans,
)
from leafline.llm.tasks import Batches, coalesce_batches, map_slices

# The 16-bit gear hash shifts two bits per byte, so it depends only on this many trailing bytes.
GEAR_WINDOW = 8
GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)

_CHUNKS_IN_MEMORY = 400_000
_PAGE_CHARS = 1024
_CHUNK_SCHEMA = (
    "doc_id long, text_hash int, start int, end int,"
    " digest_high long, digest_low int, is_repeat boolean"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 25, max_chunk_words: int = 11
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Keeps all rows and columns, and adds or replaces ``removed_spans`` (code point offsets into the
    original text) and ``removed_chars``. Matching ignores differences in whitespace between words.
    With the defaults, duplicates under 25 words are always kept and duplicates of 50 words or more
    are always removed, except for about one chunk at either end.

    Null and short texts, rows with a null id, and duplicates within one id are left unchanged.
    Texts of any length are searched in full, and empty input produces an empty result.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text"
    )
    duplicate_spans = (
        _find_duplicate_chunks(_hash_chunks(texts, min_words, max_chunk_words))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        .withColumn("spans", _merge_overlaps(F.col("spans")))
    )
    join_condition = F.expr(
        "doc.doc_id = found.doc_id and hash(doc.text) = found.text_hash"
    )
    spans = F.coalesce("found.spans", F.array())
    result_columns = {
        "text": _remove_spans(F.col("doc.text"), spans),
        "removed_spans": spans,
        "removed_chars": F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span.end - span.start
        ),
    }
    columns = {name: F.col(f"doc.`{name}`") for name in docs.columns} | result_columns
    joined = docs.alias("doc").join(
        duplicate_spans.alias("found"), join_condition, "left"
    )
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 2) + GEAR_TABLE[byte]`` at every byte using recursive doubling."""
    hashes = GEAR_TABLE[data]
    for stride in (1, 2, 4):
        hashes[stride:] += hashes[:-stride] << 2 * stride
    return hashes


def chunk_texts(
    texts: pa.Array, min_words: int, max_chunk_words: int
) -> dict[str, np.ndarray]:
    """Return the row, span and 96-bit digest of each chunk, extended to at least ``min_words``."""
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, offsets = flatten_to_bytes(padded_texts)
    in_word = ~is_ascii_whitespace(data)
    starts, ends = find_word_spans(in_word, offsets)
    first_words = np.searchsorted(starts, offsets)
    word_rows, _ = enumerate_groups(np.diff(first_words))

    # Normalize whitespace before hashing, so that exactly one space follows each word.
    in_word[ends] = True
    normalized = data[in_word]
    normalized_starts = counts_to_offsets(ends - starts + 1)
    normalized[normalized_starts[1:] - 1] = ord(" ")
    hashes = gear_hashes(normalized)[normalized_starts[:-1]]
    overlaps_previous_text = (
        normalized_starts[:-1] - normalized_starts[first_words][word_rows] < GEAR_WINDOW
    )
    hashes[overlaps_previous_text] = np.iinfo(hashes.dtype).max

    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[_window_minima(hashes, word_rows, max_chunk_words)] = True
    is_boundary[first_words] = True
    start_word, end_word = _compute_chunk_ranges(
        np.flatnonzero(is_boundary), first_words, word_rows, min_words
    )

    content = normalized.tobytes()
    byte_ranges = zip(
        normalized_starts[start_word].tolist(), normalized_starts[end_word].tolist()
    )
    digests = b"".join(
        [xxhash.xxh3_128_digest(content[low:high]) for low, high in byte_ranges]
    )
    rows = word_rows[start_word]
    end_bytes = np.minimum(
        np.append(starts, len(data))[end_word], offsets[rows + 1] - 1
    )
    text_start, start_char, end_char = byte_to_char_offsets(
        data, np.stack([offsets[rows], starts[start_word], end_bytes])
    )
    return {
        "row": rows,
        "start": (start_char - text_start).astype(np.int32),
        "end": (end_char - text_start).astype(np.int32),
        "digest_high": np.frombuffer(digests, "<i8")[::2],
        "digest_low": np.frombuffer(digests, "<i4")[2::4],
    }


def _window_minima(
    hashes: np.ndarray, word_rows: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the word index of the leftmost minimum hash in each sliding window within a text."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    packed_keys = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    minima = reduce(
        np.minimum,
        (packed_keys[shift : shift + n_windows] for shift in range(window_size)),
    )
    return minima[word_rows[:n_windows] == word_rows[window_size - 1 :]] & 0xFFFFFFFF


def _compute_chunk_ranges(
    boundaries: np.ndarray,
    first_words: np.ndarray,
    word_rows: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return word ranges from each boundary to the first one at least ``min_words`` later.

    Ranges never cross texts. If a text's last range stops short of the end, an extended copy is
    added to cover the trailing words.
    """
    start = boundaries[:-1]
    text_end = first_words[word_rows[start] + 1]
    start, text_end = (
        start[start + min_words <= text_end],
        text_end[start + min_words <= text_end],
    )
    end = boundaries[np.searchsorted(boundaries, start + min_words)]
    has_tail = (np.diff(text_end, append=-1) != 0) & (end < text_end)
    return np.append(start, start[has_tail]), np.append(end, text_end[has_tail])


def _hash_chunks(texts: DataFrame, min_words: int, max_chunk_words: int) -> DataFrame:
    """Hash all chunks, setting ``is_repeat`` if a smaller id in the same buffer has the digest."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = chunk_texts(batch["text"], min_words, max_chunk_words)
        doc_keys = batch.drop_columns("text").take(chunks.pop("row"))
        return pa.record_batch(
            dict(zip(doc_keys.column_names, doc_keys.columns)) | chunks
        )

    def flag_local_duplicates(chunks: pa.Table) -> list[pa.RecordBatch]:
        candidate_rows = np.flatnonzero(
            chunks["digest_high"].to_pandas().duplicated(keep=False)
        )
        candidates = chunks.take(candidate_rows).to_pandas()
        min_doc_ids = candidates.groupby(["digest_high", "digest_low"])[
            "doc_id"
        ].transform("min")
        is_repeat = np.zeros(len(chunks), bool)
        is_repeat[candidate_rows] = candidates["doc_id"] > min_doc_ids
        return chunks.append_column("is_repeat", [is_repeat]).to_batches()

    def process_partition(slices: Batches) -> Batches:
        for chunks in coalesce_batches(map(hash_batch, slices), _CHUNKS_IN_MEMORY):
            yield from flag_local_duplicates(chunks)

    return map_slices(texts, "text", process_partition, _CHUNK_SCHEMA)


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks that also occur in a document with a smaller id.

    Known duplicates are salted with their own id to avoid skew. However common a passage is, only
    one document per ``_CHUNKS_IN_MEMORY`` chunks is shuffled to its unsalted window partition.
    """
    salt = F.when(F.col("is_repeat"), F.col("doc_id"))
    digest_window = Window.partitionBy("digest_high", "digest_low", "salt").orderBy(
        "doc_id"
    )
    return (
        chunks.withColumn("salt", salt)
        .drop("is_repeat")
        .withColumn("holder", F.rank().over(digest_window))
        .where("salt is not null or holder > 1")
    )


def _merge_overlaps(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.end < F.get(spans, i + 1).start),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted, disjoint ``spans`` from ``text``, preserving nulls.

    Spark locates a code point by scanning from the start of the string. The text is therefore split
    into pages once, to avoid rescanning a long text for every span.
    """
    keep_starts = F.concat(F.array(F.lit(0)), spans["end"])
    keep_ends = F.concat(spans["start"], F.array(F.length(text)))

    def concat_retained_text(pages: Column) -> Column:
        def extract_substring(start: Column, end: Column) -> Column:
            first_page, last_page = (
                (offset / _PAGE_CHARS).cast("int") for offset in (start, end)
            )
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return F.substr(page_text, start % _PAGE_CHARS + 1, end - start)

        return F.array_join(F.zip_with(keep_starts, keep_ends, extract_substring), "")

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return F.when(
        F.size(spans) > 0, F.transform(F.array(pages), concat_retained_text)[0]
    ).otherwise(text)
