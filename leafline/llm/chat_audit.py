"""Checksums for verifying that formatted conversations keep every turn and the right loss mask."""

import hashlib
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leafline.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, parse_turns, unescape
from leafline.llm.tasks import Batches, map_slices

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_violations": pa.int64(),
    }
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_violations")


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return one audit row per conversation.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text included in the loss. Partial SHA-256 digests
    cannot be combined, so all parts of a conversation stream through a single task, one at a time.
    """
    loss_texts = F.filter("segments", lambda segment: segment.loss)["text"]
    parsed = parts.withColumns(
        {
            "formatted": F.array_join("segments.text", ""),
            "loss": unescape(F.array_join(loss_texts, "")),
        }
    ).withColumn("read", parse_turns(F.col("formatted"), template))
    turn_lines = F.transform(
        "read", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    audit_input = parsed.select(
        F.col("conv_id").cast("long"),
        "part",
        F.array_join(turn_lines, "").cast("binary").alias("turns"),
        F.col("loss").cast("binary"),
        F.size("read").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        F.size("violations").alias("n_violations"),
    )
    sorted_parts = audit_input.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_slices(
        sorted_parts, "turns", _audit_partition, from_arrow_schema(_AUDIT_SCHEMA)
    )


def _audit_partition(slices: Batches) -> Batches:
    parts = (part for batch in slices for part in batch.to_pylist())
    audits = (
        _audit_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while audit_rows := list(islice(audits, 10_000)):
        yield pa.RecordBatch.from_pylist(audit_rows, _AUDIT_SCHEMA)


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash, counts = (
        hashlib.sha256(),
        hashlib.sha256(),
        dict.fromkeys(_COUNT_COLUMNS, 0),
    )
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        counts = {name: total + part[name] for name, total in counts.items()}
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | digests | counts
