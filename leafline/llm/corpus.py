"""Corpus table access and settings shared by the named queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.packing import tokenize_and_chunk
from leafline.llm.toxicity import ToxicityModel, fit_toxicity
from leafline.llm.word_cache import vocabulary_path
from leafline.operators.spreading import ensure_parallelism

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, each with an ``ids_crc32`` checksum."""
    path = vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return tokenize_and_chunk(docs, path, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
