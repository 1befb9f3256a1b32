"""Small synthetic test corpora and brute-force reference helpers."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import sample_dir

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouäé"]


def make_words(count: int, seed) -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(count: int, seed) -> str:
    return " ".join(make_words(count, seed))


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def make_embeddings_df(
    spark, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    ).coalesce(3)


def with_conflicting_columns(frame: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return frame.withColumns({name: F.lit("clash") for name in names})


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def by_key(frame: DataFrame, key: str = "doc_id") -> dict:
    rows = frame.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
