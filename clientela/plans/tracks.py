"""Selection-process results as a cohort-by-track matrix, with sums,
differences, transposition, scaling, inner products and least-squares fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import normalize_label
from ..operators import linalg
from ..sources import read_export

DEFAULT_TRACKS = ["mobile", "infra", "analytics", "não classificado"]
VALUES = ["applicants", "passed", "failed"]


def _sum_or_null(c: str):
    return F.sum(c)


def track_matrix(results: DataFrame) -> DataFrame:
    """One row per (cohort, normalised track): applicants, passed and failed.

    Exact repeats count once; rows of one cohort whose tracks match after
    trimming and case folding add up.
    """
    distinct = results.dropDuplicates(["cohort_id", "track"])
    keyed = distinct.where(F.col("track").isNotNull()).withColumn("track", normalize_label("track"))
    agg = keyed.groupBy("cohort_id", "track").agg(F.sum("applicants").alias("applicants"), F.sum("passed").alias("passed"))
    return agg.withColumn("failed", F.col("applicants") - F.col("passed"))


def track_row_sums(m: DataFrame) -> DataFrame:
    sums = linalg.row_sums(m, "cohort_id", VALUES)
    tracks = m.groupBy("cohort_id").agg(F.count(F.lit(1)).cast("int").alias("tracks"))
    return sums.join(tracks, "cohort_id").select("cohort_id", "tracks", *VALUES)


def track_column_sums(m: DataFrame) -> DataFrame:
    sums = linalg.column_sums(m, "track", VALUES)
    cohorts = m.groupBy("track").agg(F.count(F.lit(1)).alias("cohorts"))
    return sums.join(cohorts, "track").select("track", "cohorts", *VALUES)


def stacked_vectors(sums: DataFrame) -> DataFrame:
    """The total, passed and failed vectors over the tracks as one matrix: ``vector``, ``track``, ``value``."""
    named = {name: sums.select("track", F.col(c).cast("bigint").alias("value")) for name, c in zip(("total", "passed", "failed"), VALUES)}
    return linalg.stack_vectors(named, label="track", row="vector", col="track")


def track_failed(m: DataFrame) -> DataFrame:
    return linalg.vector_subtract(m, m, ["cohort_id", "track"], "applicants", "passed", "failed")


def passed_transpose(m: DataFrame) -> DataFrame:
    cells = m.select(F.col("cohort_id").alias("row"), F.col("track").alias("col"), F.col("passed").alias("value"))
    t = linalg.transpose(cells)
    return t.select(F.col("row").alias("row_label"), F.col("col").alias("col_label"), "value")


def select_tracks(sums: DataFrame, labels: list[str] = DEFAULT_TRACKS) -> DataFrame:
    wanted = [lab.strip().lower() for lab in labels]
    return linalg.select_rows(sums, "track", wanted).select("track", *VALUES)


def passed_scaled(m: DataFrame, k: float = 2) -> DataFrame:
    return linalg.scale(m, "passed", k, "scaled").select("cohort_id", "track", "scaled")


def passed_failed_dot(m: DataFrame) -> DataFrame:
    return linalg.dot_by(m, "cohort_id", "passed", "failed", "dot").select("cohort_id", F.col("dot").cast("bigint"))


def ols_by_track(m: DataFrame) -> DataFrame:
    per = linalg.ols_fit(m, "applicants", "passed", group="track")
    overall = linalg.ols_fit(m, "applicants", "passed").withColumn("track", F.lit("all"))
    cols = ["track", "points", "slope", "intercept"]
    return per.select(*cols).unionByName(overall.select(*cols))


def ols_predictions(m: DataFrame) -> DataFrame:
    fit = linalg.ols_fit(m, "applicants", "passed")
    pred = linalg.ols_predict(m, fit, "applicants")
    return pred.select("cohort_id", "track", "predicted", (F.col("passed") - F.col("predicted")).alias("residual"))


# ---------------------------------------------------------------- jobs on landed tables

def load_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return track_matrix(read_export(spark, folder, "track_results"))


def run_track_matrix(spark, folder):
    return load_matrix(spark, folder)


def run_track_row_sums(spark, folder):
    return track_row_sums(load_matrix(spark, folder))


def run_track_column_sums(spark, folder):
    return track_column_sums(load_matrix(spark, folder))


def run_stacked_track_vectors(spark, folder):
    return stacked_vectors(track_column_sums(load_matrix(spark, folder)))


def run_track_failed_counts(spark, folder):
    return track_failed(load_matrix(spark, folder))


def run_track_matrix_transpose(spark, folder):
    return passed_transpose(load_matrix(spark, folder))


def run_track_select_rows(spark, folder):
    return select_tracks(track_column_sums(load_matrix(spark, folder)))


def run_track_passed_scaled(spark, folder):
    return passed_scaled(load_matrix(spark, folder))


def run_track_passed_failed_dot(spark, folder):
    return passed_failed_dot(load_matrix(spark, folder))


def run_track_ols_fit(spark, folder):
    return ols_by_track(load_matrix(spark, folder))


def run_track_ols_predict(spark, folder):
    return ols_predictions(load_matrix(spark, folder))
