"""Clusters of vectors around centroids, exact, with few distance computations.

Vectors are scaled to whole numbers, so distances, means and ties are exact and
don't depend on how the rows are spread.  Each vector keeps the distance to every
centroid as last measured, and the round of that measurement.  A centroid that
has moved by s since then (the length of its total displacement, not of its
path) is nearer by at most s.  Only centroids that may be nearest under these
bounds are measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import discard, new_folder, read_documents

#: Largest component after scaling; squared distances between such vectors of up to 64 components fit 64 bits.
LARGEST = 1 << 27
#: Relative allowance for rounded square roots, far above their error.
SLACK = 1e-9


def memory_of(k: int) -> np.dtype:
    """What is kept per vector: its centroid, and per centroid the last squared distance and when it was measured."""
    return np.dtype([("own", "<i4"), ("when", "<u2", (k,)), ("seen", "<i8", (k,))])


def _whole_numbers(batches: Iterator[pa.RecordBatch], width: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(1)
        fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
        ids, flat = batch.column(0).filter(fits), vectors.filter(fits).flatten()
        with np.errstate(all="ignore"):
            scaled = np.floor(flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width) * scale)
            usable = (np.abs(scaled) <= LARGEST).all(axis=1)
        points = scaled[usable].astype("<i4")
        yield pa.RecordBatch.from_arrays([ids.filter(pa.array(usable)), _binary(points)], ["vec_id", "point"])


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of an array."""
    size = rows.nbytes // len(rows) if len(rows) else 0
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _rows(column: pa.Array, kind: np.dtype, width: int = 1) -> np.ndarray:
    """The array behind a binary column whose values all hold ``width`` items; a copy."""
    data, count = column.buffers()[2], len(column) * width
    return np.frombuffer(data, kind, count, column.offset * width * kind.itemsize).copy() if count else np.zeros(0, kind)


def nearest(points: np.ndarray, memory: np.ndarray, history: np.ndarray) -> int:
    """Move every vector to its nearest centroid of the last round; the number of distances measured for that.

    ``history`` holds the centroids of every round so far.  Ties go to the smaller number.
    """
    now, numbers = len(history) - 1, np.arange(history.shape[1])
    # Differences of such numbers are exact as doubles as long as 64 squares are below 2**53.
    exact = np.float64 if max(np.abs(points).max(initial=0), np.abs(history).max(initial=0)) < 1 << 22 else np.int64
    moved = np.sqrt(((history[now] - history).astype(np.float64) ** 2).sum(axis=2))
    measured = 0

    def measure(rows: np.ndarray, j: int) -> None:
        nonlocal measured
        away = points[rows].astype(exact) - history[now, j].astype(exact)
        memory["seen"][rows, j] = (away * away).sum(axis=1)
        memory["when"][rows, j] = now
        measured += len(rows)

    def bounds(rows) -> tuple[np.ndarray, np.ndarray]:
        """The most that the own centroid, and the least that each centroid, can be away."""
        last, drift = np.sqrt(memory["seen"][rows].astype(np.float64)), moved[memory["when"][rows], numbers]
        own = memory["own"][rows, None]
        return np.take_along_axis(last + drift, own, axis=1) * (1 + SLACK), (last - drift) * (1 - SLACK)

    def doubtful(rows) -> np.ndarray:
        most, least = bounds(rows)
        return (least <= most) & (numbers != memory["own"][rows, None])

    rows = np.flatnonzero(doubtful(slice(None)).any(axis=1))
    for j in numbers:
        measure(rows[memory["own"][rows] == j], j)
    open_ = doubtful(rows)
    rows, open_ = rows[open_.any(axis=1)], open_[open_.any(axis=1)]
    for j in numbers:
        measure(rows[open_[:, j]], j)
    fresh = np.where(memory["when"][rows] == now, memory["seen"][rows], np.iinfo(np.int64).max)
    # In the first round nothing was measured before, so every distance is fresh.
    memory["own"][rows] = fresh.argmin(axis=1)
    return measured


def _assign(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One round: new memory of each vector; the first row of a batch holds what the batch adds to the centroids' sums."""
    k, width = history.shape[1:]
    for batch in batches:
        if not batch.num_rows:
            continue
        points = _rows(batch.column("point"), np.dtype("<i4"), width).reshape(-1, width)
        if "memory" in batch.schema.names:
            memory = _rows(batch.column("memory"), memory_of(k))
            before = memory["own"].copy()
        else:
            memory = np.zeros(len(points), memory_of(k))
            before = np.full(len(points), -1)
        nearest(points, memory, history)
        change, left = np.zeros((k, width + 1), np.int64), before != memory["own"]
        for j in range(k):
            for sign, rows in ((1, left & (memory["own"] == j)), (-1, left & (before == j))):
                change[j, :width] += sign * points[rows].sum(axis=0, dtype=np.int64)
                change[j, width] += sign * np.count_nonzero(rows)
        changes = pa.array([change.ravel().tolist()] + [None] * (len(points) - 1), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("point"), _binary(memory), changes], ["vec_id", "point", "memory", "change"]
        )


def _results(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The last assignment with exact distances."""
    k, width = history.shape[1:]
    for batch in batches:
        points, memory = _rows(batch.column("point"), np.dtype("<i4"), width).reshape(-1, width), _rows(batch.column("memory"), memory_of(k))
        nearest(points, memory, history)
        away = points.astype(np.int64) - history[-1][memory["own"]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(memory["own"]), pa.array((away * away).sum(axis=1))], ["vec_id", "cluster", "distance"]
        )


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Cluster and distance of every vector (columns vec_id and embedding), after ``rounds`` updates of ``k`` centroids.

    Components are ``floor(scale * x)``.  The first centroids are the vectors whose SHA-256 of
    ``<seed>:<vec_id>`` is smallest.  Returned per vector: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over all) and
    centroid_sha256.

    NULL vectors, vectors of another length and those with a NULL, non-finite or
    extremely large component (over 2**27 after scaling) are left out.  Repeated rows
    count each time.  Rows without a vec_id are clustered but never start a centroid.
    With fewer vectors than ``k`` there are as many centroids as vectors; an empty
    table gives an empty result.  Every round is written to the shared folder and
    the one before it deleted.  The driver holds ``k * width`` numbers a round.
    """
    spark = vectors.sparkSession
    if width > 64:
        raise ValueError("squared distances of over 64 components may not fit 64 bits")

    def written(df: DataFrame) -> tuple[DataFrame, str]:
        path = new_folder(spark, "centroids")
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path), path

    scaled = vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(
        partial(_whole_numbers, width=width, scale=scale), "vec_id bigint, point binary"
    )
    state, path = written(scaled)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.where("vec_id is not null").orderBy(draw, "point").limit(k).select("point").collect()
    if not first:
        return _described(state.selectExpr("vec_id", "0 as cluster", "0L as distance").where("false"), np.zeros((1, width), np.int64))
    history = np.array([[np.frombuffer(r.point, "<i4") for r in first]], np.int64)
    sums = [[0] * (width + 1) for _ in first]
    for _ in range(rounds):
        after, new_path = written(
            state.drop("change").mapInArrow(
                partial(_assign, history=history), "vec_id bigint, point binary, memory binary, change array<bigint>"
            )
        )
        changes = after.where("change is not null").select(F.posexplode("change").alias("at", "by"))
        for r in changes.groupBy("at").agg(F.sum(F.col("by").cast("decimal(20,0)")).alias("by")).collect():
            sums[r["at"] // (width + 1)][r["at"] % (width + 1)] += int(r["by"])
        means = [[x // s[-1] for x in s[:-1]] if s[-1] else old for s, old in zip(sums, history[-1].tolist())]
        history = np.concatenate([history, [means]])
        discard(spark, path)
        state, path = after, new_path
    if not rounds:
        state = state.withColumn("memory", F.lit(np.zeros(1, memory_of(len(first))).tobytes()))
    last, _ = written(state.select("vec_id", "point", "memory").mapInArrow(
        partial(_results, history=history), "vec_id bigint, cluster int, distance bigint"
    ))
    discard(spark, path)
    return _described(last, history[-1])


def _described(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the inertia and the digest of each row's centroid."""
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    marks = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    own = F.col("cluster") + 1
    return assigned.select(
        "vec_id", "cluster", "distance",
        F.element_at(F.array(*[F.lit(inertia.get(j, 0)).cast("bigint") for j in range(len(marks))]), own).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.element_at(F.array(*map(F.lit, marks)), own).alias("centroid_sha256"),
    )


def run_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every landed vector."""
    return cluster_vectors(read_documents(spark, folder, "embeddings"))
