"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Word shingles vote on each bit of a 64-bit fingerprint.  To find fingerprints
within a distance of 2r bits without comparing all pairs, every distinct
fingerprint emits all its variants within r bits: two fingerprints meet in at
least one variant exactly if they are within 2r bits.  One shuffle on the
variants brings them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import ddl, drop_rows, read_documents, row_key, staged, text_blocks, texts_of, with_row_key

#: Bits set in each byte value, most significant first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def shingle_hashes(text: str, width: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``width`` words, joined by a space, A-Z lower-cased; a shorter text is one run."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - width + 1)]
    stops = ends[min(width, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b], seed) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``; 0 for none.  Signed, as Spark stores it."""
    planes = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    votes = np.stack([np.bincount(planes[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * votes > len(hashes), axis=None).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        marks = pa.array([simhash(shingle_hashes(t, width)) for t in texts_of(batch)], pa.int64())
        rest = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*rest.columns, marks], [*rest.schema.names, "mark"])


def fingerprints(docs: DataFrame, *keep, width: int = 3) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the fingerprint ``mark``; texts without words have 0."""
    narrow = docs.select(*keep, "text")
    kept = [c for c in narrow.columns if c != "text"]
    return narrow.mapInArrow(partial(_fingerprints, width=width), f"{ddl(narrow, *kept)}, mark bigint")


def close_pairs(marks: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a`` < ``b``) that connect exactly the distinct ``mark`` values within ``distance`` bits.

    ``distance`` is even.  Fingerprints that meet in a variant are all within
    ``distance`` of each other, so each is linked to the smallest of them only.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    flips = [sum(1 << b for b in bits) for r in range(distance // 2 + 1) for bits in combinations(range(64), r)]
    flips = F.array(*[F.lit(f - (1 << 64) if f >= 1 << 63 else f).cast("bigint") for f in flips])
    variants = marks.select("mark", F.explode(flips).alias("flip")).select(
        F.col("mark").bitwiseXOR(F.col("flip")).alias("variant"), "mark"
    )
    # A variant meets each of its own variants at most once, so the lists are short.
    met = variants.groupBy("variant").agg(F.collect_list("mark").alias("marks")).where(F.size("marks") > 1)
    links = met.select(F.array_min("marks").alias("a"), F.explode("marks").alias("b")).where("a < b").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def connected_groups(links: DataFrame) -> DataFrame:
    """Every node of the links (``a``, ``b``) and ``root``, the smallest node that it reaches.

    Each round takes the smallest root among a node's neighbours and then the
    root of that root, so long chains shrink by a growing factor.  Rounds are
    written to the shared folder.
    """
    both = staged(links.union(links.select("b", "a")), "links")
    roots = staged(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("via")
        )
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        moved = staged(lower.join(jump, "via").select("node", "old", F.least("via", "beyond").alias("root")), "roots")
        roots = moved.select("node", "root")
        if not moved.where("old <> root").limit(1).count():
            return roots


def group_near_duplicates(docs: DataFrame, *keep, width: int = 3, distance: int = 2) -> DataFrame:
    """The columns ``keep`` (default none), doc_id, ``mark``, ``root`` and ``component_id`` of every document.

    ``root`` is the smallest fingerprint of the group and names it, whatever the doc_ids.
    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints within ``distance`` bits.  Exact copies share a fingerprint and
    cost one row in the search.  NULL and empty texts have fingerprint 0 and are
    linked like any other; repeated rows stay.  NULL doc_ids are never the
    smallest, and a group that has no other gets NULL.
    """
    marked = staged(fingerprints(docs, *keep, "doc_id", width=width), "marks")
    distinct = staged(marked.groupBy("mark").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_groups(close_pairs(distinct.select("mark"), distance))
    rooted = distinct.join(groups, F.col("mark") == F.col("node"), "left").select(
        "mark", "first", F.coalesce("root", "mark").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("mark", "root", "component_id"), "mark")


def keep_one_per_group(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates, all columns as they were.

    Rows that are equal in doc_id and text count as one.  Rows without a doc_id, and different
    texts with the same one, are documents of their own.
    """
    key = row_key().alias("_key")
    grouped = staged(group_near_duplicates(docs, key, width=width, distance=distance), "grouped")
    # One key for each group: the smallest doc_id, then the smallest hash of its text.
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    winners = first.groupBy("root").agg(F.min("_key").alias("_key"), F.count(F.lit(1)).alias("n"))
    losers = staged(grouped.join(winners.select("_key"), "_key", "left_anti").select("_key").distinct(), "losers")
    kept = drop_rows(docs, losers)
    if winners.where("n > 1").limit(1).count():
        keyed, name = with_row_key(kept)
        kept = keyed.dropDuplicates([name]).select(*[f"`{c}`" for c in docs.columns])
    return kept


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every landed document."""
    grouped = group_near_duplicates(read_documents(spark, folder))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")
