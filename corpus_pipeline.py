"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema, with ``n_chars`` recomputed when the text changes;
extra columns are dropped. Null and empty texts pass through to the packing stage, which emits an
end token for each. Duplicate rows are removed in the second stage. Empty input yields empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.corpus import read_table, train_toxicity_model, build_training_chunks
from leafline.llm.near_dedup import drop_near_duplicates
from leafline.llm.packing import assemble_sequences, pack_chunks
from leafline.llm.secret_scan import redact_secrets
from leafline.llm.substring_dedup import remove_repeated_passages
from leafline.llm.toxicity import score_toxicity
from leafline.session import build_session
from leafline.sources.scratch import replace_materialized
from leafline.sources.tables import replace_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    scored = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )
    return scored.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left blank as a result."""
    deduplicated = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    retained = deduplicated.filter(
        (F.col("removed_chars") == 0) | F.col("text").rlike(r"\S")
    )
    return _recompute_n_chars(retained)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated credential fields. No documents are dropped."""
    return _recompute_n_chars(redact_secrets(docs.select(*DOCUMENT_COLUMNS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and assign each a sequence and offset."""
    return pack_chunks(build_training_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row of padded token ids per training sequence."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of sequences"
    )
    options = parser.parse_args(argv)
    replace_table(
        assemble_sequences(run(build_session(), options.data)), options.output
    )


if __name__ == "__main__":
    main()
