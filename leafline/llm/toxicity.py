"""Passage-level toxicity filtering, so that toxic content is not diluted in long texts.

Tokens are scored by log-odds under a Dirichlet prior, and a linear scan finds all maximal-scoring
segments. In clean text, the top segment score follows a Gumbel distribution whose location grows
with the log of the text length (Karlin and Altschul, 1990). This gives each passage a p-value. The
p-values are combined into a document's evidence, which logistic regression maps to a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.llm.arrays import distinct_per_group, enumerate_groups, splitmix64
from leafline.llm.shingles import compute_shingle_sets
from leafline.llm.tasks import Batches, coalesce_batches, map_slices, map_texts
from leafline.llm.toxic_passages import (
    MIN_PASSAGE_SCORE,
    SCAN_SCHEMA,
    Lexicon,
    Tokens,
    scan_texts,
)
from leafline.operators.joins import null_safe_join
from leafline.sources.scratch import frees_its_steps, materialize

_NUM_MINHASHES = 7
_COUNTS_IN_MEMORY = 500_000


@dataclass(frozen=True)
class GumbelTail:
    """Null model for clean text: ``rate`` passages per token, with exponential score ``decay``."""

    rate: float
    decay: float

    def p_value(self, score: Column, n_tokens: Column) -> Column:
        """Return the probability that a clean text of this length has a passage scoring as high."""
        expected_count = (
            n_tokens * self.rate * F.exp(-self.decay * (score - MIN_PASSAGE_SCORE))
        )
        return F.greatest(-F.expm1(-expected_count), F.lit(1e-300))

    def evidence(self, scan: Column) -> Column:
        """Combine a scanned text's passage p-values using Fisher's method, on a log scale."""
        neg_log_p_sum = F.aggregate(
            scan["passages"]["score"],
            F.lit(0.0),
            lambda acc, score: acc - F.log(self.p_value(score, scan["n_tokens"])),
        )
        return F.log1p(neg_log_p_sum)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters fitted by ``fit_toxicity`` and applied by ``score_toxicity``."""

    lexicon: Lexicon
    token_cost: float
    tail: GumbelTail
    intercept: float
    slope: float


@frees_its_steps
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_features: int = 200_000,
    prior: float = 1.0,
    min_evidence: float = 16.0,
    token_cost: float = 0.1,
) -> ToxicityModel:
    """Fit a model on the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_labelled`` labels are sampled by id hash, and the lexicon holds at most
    ``max_features`` words and stems; these two limits bound all broadcast and collected data.
    Exact and near duplicates share a total sample weight of 1. Calibration uses leave-one-out
    scores. ``token_cost`` is a per-token penalty that keeps passages short.

    Null labels and ids are ignored, and an id with conflicting labels counts as toxic. Without
    toxic examples, the model never predicts toxic.
    """
    examples = _downweight_near_duplicates(
        _sample_labelled_texts(docs, labels, max_labelled)
    )
    lexicon = _fit_lexicon(examples, max_features, prior, min_evidence)
    scans = materialize(_scan_leave_one_out(examples, lexicon, token_cost))
    tail = _fit_gumbel_tail(scans)
    evidence_bins = (
        scans.groupBy(F.round(tail.evidence(F.col("scan")), 2).alias("evidence"))
        .agg(F.sum("toxic"), F.sum("clean"))
        .collect()
    )
    intercept, slope = _fit_logistic(*np.array(sorted(evidence_bins)).reshape(-1, 3).T)
    return ToxicityModel(lexicon, token_cost, tail, intercept, slope)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add or replace ``score`` (0 to 1), ``predicted`` and the significant ``passages``.

    Each passage has ``start`` and ``end`` code point offsets, its summed log-odds and its p-value.
    Only ``text`` is read, in full, row by row and without a shuffle. Duplicate rows get the same
    result, and a null or empty text gets the low baseline score of a text with no passages.
    """
    scan = map_texts(
        F.col("text"),
        lambda texts: scan_texts(texts, model.lexicon, model.token_cost),
        SCAN_SCHEMA,
    )
    scan_result = F.col("passages")
    score = 1 / (
        1 + F.exp(-model.intercept - model.slope * model.tail.evidence(scan_result))
    )

    def add_p_value(passage: Column) -> Column:
        p_value = model.tail.p_value(passage.score, scan_result.n_tokens).alias(
            "p_value"
        )
        return F.struct(
            *(passage[name].alias(name) for name in ("start", "end", "score")), p_value
        )

    passages = F.transform(scan_result.passages, add_p_value)
    return (
        docs.withColumn("passages", scan)
        .withColumn("score", score)
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .withColumn(
            "passages",
            F.filter(passages, lambda passage: passage.p_value <= significance),
        )
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    sampled_labels = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    return materialize(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, 5)
    signatures = np.zeros((len(texts), _NUM_MINHASHES), np.uint64)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    for column in range(_NUM_MINHASHES):
        shingles = splitmix64(shingles)
        signatures[nonempty_rows, column] = np.minimum.reduceat(
            shingles, offsets[nonempty_rows]
        )
    return pa.array(list(signatures.view(np.int64)), pa.list_(pa.int64()))


def _downweight_near_duplicates(labelled_docs: DataFrame) -> DataFrame:
    """Give each text a ``toxic`` or ``clean`` weight of 1 / its estimated near-duplicate count."""
    minhashes = labelled_docs.select(
        "doc_id",
        map_texts(F.col("text"), _compute_minhashes, "array<long>").alias("minima"),
    ).select("doc_id", F.explode("minima").alias("minimum"))
    weights = materialize(
        null_safe_join(minhashes, minhashes.groupBy("minimum").count(), ["minimum"])
        .groupBy("doc_id")
        .agg((1 / F.median("count")).alias("vote"))
    )
    return labelled_docs.join(F.broadcast(weights), "doc_id").selectExpr(
        "text", "if(is_toxic, vote, 0) as toxic", "if(is_toxic, 0, vote) as clean"
    )


def _count_features(slices: Batches) -> Batches:
    """Pre-aggregate weighted document frequencies per feature, using bounded memory."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens(batch["text"])
        token_features = tokens.features()
        features, offsets = distinct_per_group(
            token_features.ravel(), token_features.shape[1] * tokens.offsets
        )
        weights = batch.drop_columns("text").take(enumerate_groups(np.diff(offsets))[0])
        return sum_by_feature(weights.append_column("feature", pa.array(features)))

    def sum_by_feature(weights: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
        sums = weights.to_pandas().groupby("feature", sort=False, as_index=False).sum()
        return pa.RecordBatch.from_pandas(sums)

    return map(
        sum_by_feature, coalesce_batches(map(count_batch, slices), _COUNTS_IN_MEMORY)
    )


def _fit_lexicon(
    examples: DataFrame, max_features: int, prior: float, min_evidence: float
) -> Lexicon:
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ("toxic", "clean")
    ]
    counts = materialize(
        map_slices(
            examples,
            "text",
            _count_features,
            "feature long, toxic double, clean double",
        )
        .groupBy("feature")
        .agg(*sum_exprs)
    )
    totals = counts.agg(*sum_exprs).first()
    base_rate = (totals.toxic + 1) / (totals.toxic + totals.clean + 2)

    def compute_g_term(observed: Column, expected_rate: float) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * expected_rate
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    # Keep weaker features too, since leave-one-out scoring can push them over the threshold.
    g_statistic = compute_g_term(F.col("toxic"), base_rate) + compute_g_term(
        F.col("clean"), 1 - base_rate
    )
    ranked_features = counts.where(g_statistic >= min_evidence / 2).orderBy(
        g_statistic.desc(), "feature"
    )
    columns = (
        column.to_numpy()
        for column in ranked_features.limit(max_features).toArrow().columns
    )
    return Lexicon(*columns, base_rate, prior, min_evidence)


def _scan_leave_one_out(
    examples: DataFrame, lexicon: Lexicon, token_cost: float
) -> DataFrame:
    def scan_partition(slices: Batches) -> Batches:
        for batch in slices:
            weights = batch.select(["toxic", "clean"])
            scan_results = scan_texts(
                batch["text"], lexicon, token_cost, np.column_stack(weights.columns)
            )
            yield weights.append_column("scan", scan_results)

    schema = f"toxic double, clean double, scan struct<{SCAN_SCHEMA}>"
    return map_slices(examples, "text", scan_partition, schema)


def _fit_gumbel_tail(scans: DataFrame) -> GumbelTail:
    """Fit the tail on clean texts, plus one pseudo-passage with decay 1, as for true log-odds."""
    scores = F.col("scan.passages.score")
    excess = F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + score - MIN_PASSAGE_SCORE
    )
    metrics = (F.col("scan.n_tokens"), F.size(scores), excess)
    n_tokens, n_passages, total_excess = scans.agg(
        *(
            1 + F.coalesce(F.sum(F.col("clean") * metric), F.lit(0.0))
            for metric in metrics
        )
    ).first()
    return GumbelTail(rate=n_passages / n_tokens, decay=n_passages / total_excess)


def _fit_logistic(
    evidence: np.ndarray, toxic: np.ndarray, clean: np.ndarray
) -> list[float]:
    """Fit the intercept and slope of an L2-regularized logistic regression by Newton's method.

    One clean pseudo-observation with zero evidence is added to the data.
    """
    design = np.column_stack([np.ones(len(evidence) + 1), np.append(evidence, 0)])
    toxic, total = np.append(toxic, 0), np.append(toxic + clean, 1)
    ridge = np.diag([0.01, 0.5])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (toxic - total * probs) - ridge @ coefficients
        hessian = (design.T * total * probs * (1 - probs)) @ design + ridge
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients.tolist()
