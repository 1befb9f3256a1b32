"""Named queries that run the corpus operators on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.byte_bpe import round_trip_bpe
from leafline.llm.corpus import (
    is_held_out,
    read_table,
    train_toxicity_model,
    build_training_chunks,
)
from leafline.llm.grid_join import embedding_classes
from leafline.llm.near_dedup import near_duplicate_classes
from leafline.llm.neighbours import build_index, search_index
from leafline.llm.packing import pack_chunks
from leafline.llm.secret_scan import STRONG_KINDS, scan_secrets
from leafline.llm.substring_dedup import remove_repeated_passages
from leafline.llm.toxicity import score_toxicity
from leafline.llm.warc import describe_pages, read_archives, write_archives
from leafline.llm.word_cache import vocabulary_path
from leafline.sources.scratch import new_scratch_dir

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and include the passages that explain the score."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        "predicted",
        "passages",
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report what was removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, hashing the ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip_bpe(docs, vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then list their contents."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(pages, output or new_scratch_dir(spark, "archives"))
    return describe_pages(read_archives(archives))


def report_secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def pack_training_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents' tokens into training sequences, with a checksum for each chunk."""
    docs = read_table(spark, data_dir, "documents")
    return pack_chunks(build_training_chunks(docs, tokenizer_dir).drop("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with high cosine similarity and mark one per cluster to keep."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and mark one per cluster to keep."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
