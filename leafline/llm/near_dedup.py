"""Near-duplicate detection using HyperMinHash LSH, verified with exact Jaccard similarity."""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.llm.hyperminhash import HyperMinHash
from leafline.llm.linking import find_connected_components, build_similarity_edges
from leafline.llm.shingles import ExactJaccard, compute_shingle_sets
from leafline.llm.tasks import map_texts
from leafline.operators.joins import null_safe_join
from leafline.sources.scratch import frees_its_steps, materialize

# Number of shingles that count as one extra document when sizing comparison blocks.
_SHINGLES_PER_ROW = 500


@frees_its_steps
def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75, block_rows: int = 1000
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether that is the row's own id). Identical sets are
    deduplicated first. Sketches that share a band and pass the collision-corrected estimate form
    candidate clusters, within which every edge is verified on the full sets. Each task compares
    about ``block_rows`` documents at a time.

    Null and blank texts never match. Rows with a null id never match and get a null component.
    Rows that share an id are treated as one document with the edges of all its texts. Texts are
    never truncated, other columns are ignored, and empty input returns an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketcher = HyperMinHash(percent)
    sketches = materialize(_compute_sketches(docs, sketcher, shingle_words))
    valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
    distinct_sets = materialize(
        valid_sketches.groupBy("digest", "n_shingles", "sketch").agg(
            F.min("doc_id").alias("node")
        )
    )
    exact_matches = null_safe_join(
        valid_sketches, distinct_sets.select("digest", "node"), ["digest"]
    )

    # Skip sets so small that one extra shingle misses the threshold; they can only match exactly.
    comparable = distinct_sets.filter(F.col("n_shingles") * (100 - percent) >= percent)
    weights = comparable.select(
        "node", (1 + F.col("n_shingles") / _SHINGLES_PER_ROW).alias("weight")
    )
    verified_edges = build_similarity_edges(
        _find_candidate_clusters(comparable, sketcher, block_rows).join(
            weights, "node"
        ),
        docs.toDF("node", "payload"),
        ExactJaccard(shingle_words, percent),
        block_rows,
    )

    edges = (
        exact_matches.filter("doc_id != node")
        .select("doc_id", "node")
        .union(verified_edges)
    )
    components = find_connected_components(edges).withColumnRenamed("node", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one row per cluster found by ``near_duplicate_classes``, preserving all columns.

    If several rows share the kept id, the one whose text sorts last is retained. Rows with a null
    id are always retained.
    """
    affected_ids = materialize(
        near_duplicate_classes(docs, **kwargs)
        .filter("doc_id is not null")
        .groupBy("doc_id", "kept")
        .count()
        .filter("not kept or count > 1")
        .drop("count")
    )
    unique_docs = docs.join(affected_ids.select("doc_id"), "doc_id", "left_anti").to(
        docs.schema
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.struct("text")).alias("row"))
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def _compute_sketches(
    docs: DataFrame, sketcher: HyperMinHash, shingle_words: int
) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        shingle_sets = (shingles[start:end] for start, end in zip(offsets, offsets[1:]))
        return pa.StructArray.from_arrays(
            [
                offsets[1:] - offsets[:-1],
                pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                sketcher.sketch(shingles, offsets),
            ],
            ["n_shingles", "digest", "sketch"],
        )

    signature = map_texts(
        F.col("text"), sketch_texts, "n_shingles long, digest binary, sketch binary"
    )
    return docs.select("doc_id", signature.alias("described")).select(
        "doc_id", "described.*"
    )


def _find_candidate_clusters(
    sets: DataFrame, sketcher: HyperMinHash, block_rows: int
) -> DataFrame:
    """Assign each ``node`` that may have a near-duplicate to its candidate cluster, ``grp``."""
    band_keys = map_texts(F.col("sketch"), sketcher.band_keys, "array<long>")
    bands = sets.select("node", band_keys.alias("keys")).select(
        F.explode("keys").alias("grp"), "node", F.lit(1).alias("weight")
    )
    sketches = sets.select("node", F.col("sketch").alias("payload"))
    clusters = find_connected_components(
        build_similarity_edges(bands, sketches, sketcher, block_rows)
    )
    return clusters.select(
        F.col("component").alias("grp"),
        F.explode(F.array("node", "component")).alias("node"),
    ).distinct()
