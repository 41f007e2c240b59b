"""Quality scores for documents, learned from labelled ones.

A few statistics describe each text.  Random Fourier features turn them into a space
in which a linear model approximates regression with a Gaussian kernel.  Each
partition adds up its part of the normal equations, so fitting moves a matrix of fixed
size instead of rows.  The equations are kept by fold: models that leave one fold out
score it, and those scores calibrate the final model (isotonic regression).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import read_documents, staged
from .quality_rules import with_counts
from .text_statistics import COUNTS

#: Documents are dealt to folds by their id; fold 0 is never learned from.
FOLDS = 5


def fold_of(doc_id: str | Column = "doc_id") -> Column:
    """Unsigned CRC-32 of the id as text, modulo the number of folds."""
    return F.coalesce(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS, F.lit(0)).cast("int")


def statistics(batch: pa.RecordBatch) -> np.ndarray:
    """One row of statistics for each row of counts; shares are on a root scale, which spreads small ones."""
    c = {name: batch.column(name).to_numpy().astype(np.float64) for name in COUNTS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), np.log1p(c["n_lines"]), np.log(chars / words),
        np.sqrt(c["n_symbols"] / words), np.sqrt(c["n_marks"] / words), np.sqrt(c["n_dup_lines"] / np.maximum(c["n_lines"], 1)),
        np.sqrt(c["n_repeat_words"] / words), c["n_distinct_words"] / words, np.sqrt(c["n_upper"] / chars), np.sqrt(c["n_digits"] / chars),
    ])


@dataclass(frozen=True)
class Features:
    """Random Fourier features of standardised statistics, and a constant."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        x = np.clip((statistics(batch) - self.mean) / self.scale, -5, 5)
        waves = np.cos(x @ self.waves + self.phase) * np.sqrt(2 / len(self.phase))
        return np.column_stack([waves, np.ones(len(x))])


def make_features(mean: np.ndarray, scale: np.ndarray, size: int = 200, width: float = 4.0, seed: int = 7) -> Features:
    """Features for a Gaussian kernel of the given width."""
    draw = np.random.default_rng(seed)
    return Features(mean, scale, draw.normal(0, 1 / width, (len(mean), size)), draw.uniform(0, 2 * np.pi, size))


def _vector_sums(rows: DataFrame, *by: str) -> dict[tuple, np.ndarray]:
    """Sum of the arrays ``values`` for each group; there are as many groups as a model has rows."""
    summed = rows.groupBy(*by).agg(Summarizer.sum(array_to_vector("values")).alias("s")).collect()
    return {tuple(r[c] for c in by): r["s"].toArray() for r in summed}


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = statistics(batch)
        values = np.concatenate(([len(x)], x.sum(axis=0), (x**2).sum(axis=0)))
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([values])], ["part", "values"])


@dataclass(frozen=True)
class QualityModel:
    """Features, weights, and the steps of the calibration (raw score to share of good documents)."""

    features: Features
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.interp(self.features(batch) @ self.weights, self.raw, self.share)


def isotonic(raw: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing share of good rows over sorted ``raw`` scores: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for r, g, n in zip(raw, good, count):
        pools.append([r * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    r, g, n = np.array(pools).T
    return r / n, g / n


def fit_quality_model(labelled: DataFrame, ridge: float = 1.0) -> QualityModel | None:
    """Fit on a staged table of counts with ``fold`` and ``quality`` (0 or 1); None if it is empty."""
    moments = _vector_sums(labelled.select(*COUNTS).mapInArrow(_moments, "part bigint, values array<double>"), "part")
    if not moments:
        return None
    n, sums = moments[(0,)][0], moments[(0,)][1:].reshape(2, -1)
    mean = sums[0] / n
    features = make_features(mean, np.sqrt(np.maximum(sums[1] / n - mean**2, 1e-4)))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fold, the rows of X'X with X'y as a last column, summed over the partition."""
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            x, fold = features(batch), batch.column("fold").to_numpy()
            full = np.column_stack([x, batch.column("quality").to_numpy()])
            for f in np.unique(fold):
                totals[f] = totals.get(f, 0) + x[fold == f].T @ full[fold == f]
        for f, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), f), pa.int32()), pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total))], ["fold", "row", "values"]
            )

    sums = _vector_sums(labelled.mapInArrow(equations, "fold int, row int, values array<double>"), "fold", "row")
    size = max(row for _, row in sums) + 1
    by_fold = {f: np.stack([sums[f, i] for i in range(size)]) for f in {f for f, _ in sums}}
    total = sum(by_fold.values())

    def solved(m: np.ndarray) -> np.ndarray:
        return np.linalg.solve(m[:, :-1] + ridge * np.diag([1.0] * (size - 1) + [1e-6]), m[:, -1])

    left_out = {f: solved(total - m) if len(by_fold) > 1 else solved(total) for f, m in by_fold.items()}

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.stack([left_out[f] for f in batch.column("fold").to_numpy()])
            raw = np.clip(np.einsum("ij,ij->i", features(batch), weights), -1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw, 3)), batch.column("quality")], ["raw", "quality"])

    # At most 3,001 rounded scores.
    steps = labelled.mapInArrow(raw_scores, "raw double, quality int").groupBy("raw").agg(
        F.sum("quality").alias("good"), F.count(F.lit(1)).alias("n")
    ).toPandas().sort_values("raw")
    return QualityModel(features, solved(total), *isotonic(steps["raw"].to_numpy(), steps["good"].to_numpy(float), steps["n"].to_numpy(float)))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, ``held_out``, ``score`` (0 to 1, higher: better) and ``predicted``.

    ``labels`` has doc_id and ``quality`` (0 or 1; NULLs are ignored).  Held-out documents are
    never learned from, and neither are ids, languages or sources.  NULL and empty texts are
    scored as texts without words; repeated rows get equal scores.  Without any labels every
    score is 0.5.
    """
    counted = staged(with_counts(docs, "doc_id").withColumn("fold", fold_of()), "counts")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    model = fit_quality_model(staged(counted.where("fold > 0").join(known, "doc_id").drop("doc_id"), "labelled"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shared.value(batch) if shared.value else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("fold"), pa.array(values)], ["doc_id", "fold", "score"])

    kind = counted.schema["doc_id"].dataType.simpleString()
    scored = counted.mapInArrow(score, f"doc_id {kind}, fold int, score double")
    return scored.select("doc_id", (F.col("fold") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all landed documents, learned from the landed labels."""
    return score_quality(read_documents(spark, folder), read_documents(spark, folder, "labels"))
