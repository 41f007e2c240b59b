"""Passages of benchmark items in documents, found with DataFrame functions only.

An item is cut into windows of 13 words.  A window that occurs in a document covers
at least one of the document's aligned stretches of seven words (those at
positions 0, 7, 14, ...), so only these are hashed and looked up among all seven-word
stretches of the items.  Around each find the full windows are looked up and
compared word by word.  Where the items are too many to be sent to every executor, only the
hashes of stretches are shuffled, and documents with finds are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import BROADCAST_BYTES, bounded_broadcast, drop_rows, is_small, read_documents, row_key, staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that are neither letters nor digits separate words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for NULL."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def _positions(last: Column) -> Column:
    """0 to ``last``; empty if that is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _run(words: Column, start: Column, size: Column | int) -> Column:
    return F.slice(words, start + 1, size if isinstance(size, Column) else F.lit(size))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``size``, ``hash``, ``gram`` (its words) and ``items`` (ids of items with it).

    An item with fewer words is one window; one without words has none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    sized = items.withColumn("size", F.least(F.size("words"), F.lit(window)))
    grams = sized.select("item_id", "size", "words", F.explode(_positions(F.size("words") - F.col("size"))).alias("at")).select(
        "item_id", "size", _run(F.col("words"), F.col("at"), F.col("size")).alias("gram")
    )
    return grams.groupBy("size", "gram").agg(F.sort_array(F.collect_set("item_id")).alias("items")).withColumn("hash", F.xxhash64("gram"))


def find_windows(docs: DataFrame, windows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Row key ``_key``, word position ``at``, ``size`` and ``items`` of every occurrence of a window in ``docs``.

    ``windows`` is a staged table, sent to every executor if it takes at most ``broadcast_bytes``.
    Occurrences can be listed more than once.
    """
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # at most one for each length up to a window
    # A window of n words covers an aligned stretch of (n + 1) // 2 words wherever it lies.
    steps = sorted({(n + 1) // 2 for n in sizes})
    step = F.floor((F.col("size") + 1) / 2).cast("int")
    seeds = staged(
        windows.select("size", step.alias("step"), F.explode(_positions(F.col("size") - step)).alias("from"), "gram")
        .select("size", F.xxhash64(_run(F.col("gram"), F.col("from"), F.col("step"))).alias("seed")).distinct(),
        "seeds",
    )
    words = docs.select(row_key().alias("_key"), words_of(F.col("text")).alias("words"))
    count = F.size("words")

    def stretches(size: int) -> Column:
        return F.transform(_positions(F.floor(count / size).cast("int") - 1), lambda k: F.struct(
            (k * size).alias("place"), F.lit(size).alias("step"), F.xxhash64(_run(F.col("words"), k * size, size)).alias("seed")
        ))

    none = F.array().cast("array<struct<place:int,step:int,seed:bigint>>")
    each = F.inline(F.concat(none, *map(stretches, steps)))
    small = is_small(windows, broadcast_bytes)
    if small:
        # There are at most as many seeds of each length as words in the items.
        found = words.select("_key", "words", each).join(F.broadcast(seeds), "seed")
    else:
        finds = words.select("_key", each).join(seeds, "seed").groupBy("_key").agg(F.collect_set(F.struct("place", "step", "size")).alias("finds"))
        found = words.join(bounded_broadcast(staged(finds, "finds")), "_key").select("_key", "words", F.inline("finds"))
    first = F.greatest(F.lit(0), F.col("place") + F.col("step") - F.col("size"))
    last = F.least(F.col("place"), count - F.col("size"))
    near = found.where(last >= first).select("_key", "size", F.explode(F.transform(
        F.sequence(first, last), lambda p: F.struct(p.alias("at"), _run(F.col("words"), p, F.col("size")).alias("seen"))
    )).alias("w")).select("_key", "size", "w.at", "w.seen", F.xxhash64("w.seen").alias("hash"))
    return near.join(F.broadcast(windows) if small else windows, ["size", "hash"]).where("seen = gram").select("_key", "at", "size", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, *keep: str | Column, window: int = WINDOW, least_percent: int = 5,
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """How much of each document lies inside benchmark windows.

    Returns the columns ``keep`` (default doc_id), ``n_words``, ``n_hit`` (words inside any
    occurrence), ``item_ids`` (sorted as text) and ``contaminated`` (hit words are at
    least ``least_percent`` of all).  NULL and empty texts have no words; equal rows get equal
    results; an empty benchmark hits nothing.
    """
    windows = staged(item_windows(benchmark, window), "windows")
    spans = F.sort_array(F.collect_set(F.struct("at", (F.col("at") + F.col("size")).alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, w: F.struct(
            (s["n"] + F.greatest(F.lit(0), w["end"] - F.greatest(w["at"], s["end"]))).alias("n"),
            F.greatest(s["end"], w["end"]).alias("end"),
        ), lambda s: s["n"],
    )
    items = F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda i: i.cast("string")))
    hits = find_windows(docs, windows, broadcast_bytes).groupBy("_key").agg(covered.cast("bigint").alias("n_hit"), items.alias("item_ids"))
    counted = docs.select(
        row_key().alias("_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"), *(keep or ("doc_id",))
    )
    kept = [c for c in counted.columns if c not in ("_key", "n_words")]
    return counted.join(hits, "_key", "left").select(
        *kept, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")), F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns as they were."""
    key = row_key().alias("key")
    hit = contamination(docs, benchmark, key).where("contaminated").select(F.col("key").alias("_key")).distinct()
    return drop_rows(docs, staged(hit, "contaminated"))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every landed document with the landed benchmark."""
    found = contamination(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
