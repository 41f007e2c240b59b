"""Quality rules whose thresholds follow the documents of the same language and source.

Every document gets a few counts and rates.  Per language and source, a
quantile sketch of each rate gives its lower quartile and median; a document
far above (or, for word length, below) what is usual in its group is rejected.
Sketches merge, so the thresholds of languages and of all documents need no other pass
over the texts.  The fewer documents a group has, the nearer are its thresholds to those of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import bounded_broadcast, ddl, drop_rows, read_documents, row_key, staged, text_blocks, texts_of
from .text_statistics import COUNTS, text_counts

GROUP = ("lang", "source")


@dataclass(frozen=True)
class Rate:
    """A rate of a text and the least spread that its group is taken to have."""

    count: str
    per: str
    least_spread: float
    both_sides: bool = False


RATES = {
    "symbol_rate": Rate("n_symbols", "n_words", 0.05),
    "repeat_rate": Rate("n_repeat_words", "n_words", 0.12),
    "line_repeat_rate": Rate("n_dup_lines", "n_lines", 0.2),
    "upper_rate": Rate("n_upper", "word_chars", 0.04),
    "mark_rate": Rate("n_marks", "n_words", 0.04),
    "word_length": Rate("word_chars", "n_words", 0.5, both_sides=True),
}


def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` of each batch by its counts."""
    for batch in text_blocks(batches):
        counts = zip(*map(text_counts, texts_of(batch)))
        rest = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, *(pa.array(c, pa.int64()) for c in counts)], [*rest.schema.names, *COUNTS]
        )


def with_counts(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts of its texts (NULL text: no words)."""
    narrow = docs.select(*keep, "text")
    kept = [c for c in narrow.columns if c != "text"]
    return narrow.mapInArrow(count_texts, f"{ddl(narrow, *kept)}, {', '.join(f'{c} bigint' for c in COUNTS)}")


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them in word triples that repeat within the text."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def group_thresholds(counted: DataFrame, even_rows: int = 200, spread: float = 6.0, k: int = 400) -> DataFrame:
    """Per language and source, a struct ``limits`` with the bounds ``<rate>_low`` and ``<rate>_high``.

    A bound lies ``spread`` times the distance from lower quartile to median
    away from the median, so up to half of a group may be junk without moving it
    far.  A group of n documents has a weight of n / (n + ``even_rows``) in its bounds; the rest comes from its
    language, in which all documents count in the same way.
    """
    rated = counted.where("n_words > 0").select(
        *GROUP, *[(F.col(r.count) / F.greatest(F.col(r.per), F.lit(1))).cast("double").alias(name) for name, r in RATES.items()]
    )
    sketches = staged(
        rated.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(c, k).alias(c) for c in RATES]),
        "sketches",
    )

    def merged(*by: str) -> DataFrame:
        level = sketches.groupBy(*by).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in RATES])
        return level.where("n > 0")  # an empty table has one empty sketch

    def limits(level: DataFrame, out: str, *by: str) -> DataFrame:
        bounds = []
        for name, rate in RATES.items():
            middle = F.kll_sketch_get_quantile_double(name, F.lit(0.5))
            width = spread * F.greatest(middle - F.kll_sketch_get_quantile_double(name, F.lit(0.25)), F.lit(rate.least_spread / 2))
            bounds += [(middle + width).alias(f"{name}_high"), (middle - width if rate.both_sides else F.lit(-1.0)).alias(f"{name}_low")]
        return level.select(*[F.col(c).alias(f"{out}_{c}") for c in by], F.col("n").alias(f"{out}_n"), F.struct(*bounds).alias(out))

    own, language, overall = limits(sketches, "own", *GROUP), limits(merged("lang"), "language", "lang"), limits(merged(), "overall")

    def mixed(name: str) -> Column:
        weights = [F.col(f"{level}_n") / (F.col(f"{level}_n") + even_rows) for level in ("own", "language")]
        general = weights[1] * F.col(f"language.{name}") + (1 - weights[1]) * F.col(f"overall.{name}")
        return (weights[0] * F.col(f"own.{name}") + (1 - weights[0]) * general).alias(name)

    return (
        own.join(language, F.col("own_lang").eqNullSafe(F.col("language_lang")), "left")
        .join(F.broadcast(overall), F.lit(True), "left")  # one row
        .select("own_lang", "own_source", F.struct(*[mixed(f"{name}_{side}") for name in RATES for side in ("high", "low")]).alias("limits"))
    )


def judge(counted: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``."""
    usual = F.lit(True)
    for name, rate in RATES.items():
        value = F.col(rate.count) / F.greatest(F.col(rate.per), F.lit(1))
        usual &= value.between(F.col(f"limits.{name}_low"), F.col(f"limits.{name}_high"))
    joined = counted.join(
        bounded_broadcast(thresholds),
        F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left",
    )
    return joined.select(
        *counted.columns, base_failed().alias("base_failed"), (~base_failed() & F.coalesce(usual, F.lit(False))).alias("kept")
    )


def quality_verdicts(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """The columns ``keep`` (default doc_id) of every document with its counts, ``base_failed`` and ``kept``.

    Repeated rows get equal verdicts.  NULL and empty texts have no words and are
    not kept.  NULL languages and sources form groups of their own.  An empty
    table gives an empty result.
    """
    counted = staged(with_counts(docs, *(keep or ("doc_id",)), *GROUP), "counts")
    return judge(counted, staged(group_thresholds(counted), "thresholds"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns as they were."""
    rejected = staged(quality_verdicts(docs, row_key().alias("_key")).where("not kept").select("_key").distinct(), "rejected")
    return drop_rows(docs, rejected)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every landed document."""
    return quality_verdicts(read_documents(spark, folder)).drop("lang", "source")
