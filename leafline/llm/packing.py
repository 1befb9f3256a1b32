"""Pack tokenized documents into fixed-length training sequences with little padding."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leafline.llm.arrays import enumerate_groups, counts_to_offsets
from leafline.llm.pack_plan import Layout, plan_layouts
from leafline.llm.tasks import Batches, map_slices, broadcast_cached_factory
from leafline.llm.word_cache import (
    TOKEN_IDS_ARROW_TYPE,
    TOKENIZER_SLICE_BYTES,
    WordCache,
)
from leafline.sources.scratch import materialize

CONTEXT_LENGTH = 2048

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)
# Salt buckets per shuffle partition when ranking chunks, to reduce partition skew.
_SALTS_PER_PARTITION = 16
_WORDS_PER_CALL = 2000
_TOKENIZER_PROBE_TEXT = (
    "It's a test, of sorts.\nThe  end.\n\n 12 3,5 (née e.g., ok...)\nx"
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into full windows plus a remainder.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields
    only ``eos_id``. Rows with null or duplicate ids are included; other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = broadcast_cached_factory(docs.sparkSession, build_encoder, definition)

    def chunk_batches(batches: Batches) -> Batches:
        encode = get_encoder()
        return (
            _build_chunk_batch(batch["doc_id"], encode(batch["text"]), eos_id, window)
            for batch in batches
        )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_slices(
        texts, "text", chunk_batches, _CHUNK_SCHEMA, TOKENIZER_SLICE_BYTES
    )


def pack_chunks(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, depth: int = 3, classes: int = 512
) -> DataFrame:
    """Pack chunks contiguously into sequences, adding or replacing ``sequence_id`` and ``offset``.

    ``chunks`` has ``doc_id``, ``start`` and a ``length`` from 1 to ``window``; other columns are
    passed through. Only the length histogram is collected for planning (see ``plan_layouts``).
    Chunks of each length are then ranked globally and assigned to that length's slots in order.
    Duplicate chunks get distinct positions, and empty input returns an empty result.
    """
    spark = chunks.sparkSession
    chunks_df = materialize(chunks.drop("sequence_id", "offset"), compression="zstd")
    histogram = dict(chunks_df.groupBy("length").count().collect())
    if not all(length in range(1, window + 1) for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {window}")
    slots = _build_slot_table(spark, plan_layouts(histogram, window, depth, classes))
    n_salts = _SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = chunks_df.select(
        F.struct("*").alias("piece"),
        F.col("length").alias("size"),
        _compute_salt(histogram, window, n_salts).alias("salt"),
    )

    # The rank offsets are small enough to broadcast: at most ``n_salts`` plus ``window`` rows.
    running_count = F.sum("count").over(Window.partitionBy("size").orderBy("salt"))
    rank_offsets = (
        salted.groupBy("size", "salt")
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    salt_window = Window.partitionBy("size", "salt").orderBy(
        "piece.doc_id", "piece.start"
    )
    return (
        salted.withColumn("place", F.row_number().over(salt_window) - 1)
        .join(F.broadcast(rank_offsets), ["size", "salt"])
        .withColumn("rank", F.col("earlier") + F.col("place"))
        .join(F.broadcast(slots), "size")
        .filter("rank >= first_rank and rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div times as sequence_id",
            "first_offset + (rank - first_rank) % times * size as offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return each sequence's padded ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        )
    )


def build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids, given a ``tokenizers`` JSON definition.

    Uses a per-word cache if a probe text shows that the tokenizer encodes words independently.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        strings = texts.fill_null("").to_pylist()
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in strings]
        return pa.array(ids, TOKEN_IDS_ARROW_TYPE)

    def encode_words(words: list[str]) -> pa.ListArray:
        encoded = [pa.array([], TOKEN_IDS_ARROW_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            tokens = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(batch) + 1))
            encoded.append(
                pa.ListArray.from_arrays(offsets, pa.array(tokens.ids, pa.int32()))
            )
        return pa.concat_arrays(encoded)

    encode_cached = WordCache(encode_words).encode
    probe = pa.array([_TOKENIZER_PROBE_TEXT])
    return (
        encode_cached if encode_cached(probe) == encode_texts(probe) else encode_texts
    )


def _build_chunk_batch(
    doc_ids: pa.Array, id_lists: pa.ListArray, eos_id: int, window: int
) -> pa.RecordBatch:
    counts = id_lists.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        id_lists.flatten().to_numpy().astype("<u4"), np.cumsum(counts), eos_id
    )
    row, chunk_idx = enumerate_groups(counts // window + 1)
    doc_tokens = counts[row] + 1
    start = chunk_idx * window
    length = np.minimum(doc_tokens - start, window)
    offsets = pa.py_buffer((4 * counts_to_offsets(length)).astype(np.int32))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(row), [None, offsets, pa.py_buffer(ids)]
            ),
        }
    )


def _compute_salt(histogram: dict[int, int], window: int, n_salts: int) -> Column:
    """Compute each chunk's salt, dividing ``n_salts`` buckets among lengths by frequency."""
    total = sum(histogram.values()) or 1
    buckets = (
        -(-histogram.get(length, 1) * n_salts // total) for length in range(window + 1)
    )
    return F.expr(
        f"pmod(xxhash64(doc_id, start), array({', '.join(map(str, buckets))})[length])"
    )


def _build_slot_table(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup of the rank range, first sequence and first offset per layout and length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for chunk_counts, repeats in layouts:
        offset = 0
        for length, count in chunk_counts.items():
            first_rank = next_rank[length]
            next_rank[length] += repeats * count
            slots.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
