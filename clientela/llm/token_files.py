"""Token ids of documents in compact files that can be decoded block by block.

A token folder holds two Parquet tables, so any store that Spark writes to can hold it:

* ``code``: ``id`` and ``length`` of the canonical Huffman code of every token id.
* ``blocks``: runs of whole documents in ascending doc_id order.  ``part`` and
  ``block`` number them; ``first_token`` is the number of ids before the block
  within its part; ``doc_ids`` and ``sizes`` list the documents and their ids;
  ``stretches`` holds a bit offset (little-endian, 64 bits) for every 256 ids of a
  document; ``data`` holds the codes, each document from a new byte on.

A block needs nothing but the code to be decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from ..session import shuffle_partitions
from .common import new_folder, read_documents, staged, text_blocks, texts_of, tokenizer_file
from .huffman import STRETCH, canonical_code, code_lengths, decode, encode
from .pretokens import byte_characters, read_vocabulary, split_added, split_pieces

#: Ids after which a block is closed at the end of its document.
BLOCK_TOKENS = 1 << 18
#: Pieces whose ids a Python worker remembers.
REMEMBERED = 1_000_000


def _ragged(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` at ``starts`` with ``sizes`` elements, one after another."""
    shift = starts - np.concatenate(([0], np.cumsum(sizes)[:-1]))
    return flat[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class PieceEncoder:
    """Token ids of texts, with one call of the tokenizer's model for each distinct piece.

    Pieces met before are kept in ``known``, an Arrow array, and their ids as runs of ``ids``:
    far less memory than Python objects, and a whole block is looked up at once.
    """

    def __init__(self, spec: str):
        self.vocabulary = read_vocabulary(spec)
        self.model = Tokenizer.from_str(spec).model
        self.letters = np.array([ord(c) for c in byte_characters()], np.uint32)
        self.known = pa.array([], pa.large_binary())
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, pieces: pa.LargeBinaryArray) -> None:
        """Add distinct new ``pieces`` and their ids."""
        data = b"".join(pieces.to_pylist())
        spelled = self.letters[np.frombuffer(data, np.uint8)].tobytes().decode("utf-32-le")
        ends = np.cumsum(pc.binary_length(pieces).to_numpy()).tolist()
        found = [[t.id for t in self.model.tokenize(spelled[a:b])] for a, b in zip([0, *ends], ends)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(lengths)))
        self.known = pa.concat_arrays([self.known, pieces])

    def keep(self, rows: np.ndarray) -> None:
        """Forget all known pieces but those at ``rows``."""
        lengths = np.diff(self.bounds)[rows]
        self.ids = _ragged(self.ids, self.bounds[rows], lengths)
        self.bounds = np.concatenate(([0], np.cumsum(lengths)))
        self.known = self.known.take(pa.array(rows))

    def look_up(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """The place of each of the distinct ``pieces`` in ``known``; common ones are in nearly every block and stay there."""
        at = pc.index_in(pieces, value_set=self.known)
        if len(self.known) + at.null_count > REMEMBERED:
            self.keep(at.drop_null().to_numpy())
            at = pc.index_in(pieces, value_set=self.known)
        rows = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        new = rows < 0
        if new.any():
            rows[new] = len(self.known) + np.arange(new.sum())
            self.learn(pieces.filter(pa.array(new)))
        return rows

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end_id``, and the number of ids of every text."""
        parts, owner, tokens = split_added(texts, self.vocabulary.added_pattern)
        pieces = split_pieces(parts)
        rows = self.look_up(pieces.distinct)[pieces.which]
        # The token that ends each part is one more piece, with its id behind those of the known pieces.
        marks = np.array([self.vocabulary.added.get(token, end_id) for token in tokens], np.uint32)
        after = np.searchsorted(pieces.text, np.arange(len(parts)), side="right")
        starts = np.insert(self.bounds[rows], after, len(self.ids) + np.arange(len(parts)))
        lengths = np.insert(self.bounds[rows + 1] - self.bounds[rows], after, 1)
        part = np.insert(pieces.text, after, np.arange(len(parts)))
        sizes = np.bincount(owner[part], weights=lengths, minlength=len(texts)).astype(np.int64)
        return _ragged(np.concatenate((self.ids, marks)), starts, lengths), sizes


@lru_cache(maxsize=1)
def worker_encoder(shared: Broadcast) -> PieceEncoder:
    """The encoder of a Python worker, which goes on with the pieces of earlier tasks."""
    return PieceEncoder(shared.value)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of ``data`` between ``bounds`` as binary values."""
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> tuple[DataFrame, np.dtype]:
    """Staged table of doc_id, ``n_tokens`` and ``ids`` (binary, of the returned type) of every document."""
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()
    vocabulary = read_vocabulary(spec)
    kind = np.dtype("<u2" if max(vocabulary.size, end_id + 1, *vocabulary.added.values()) <= 1 << 16 else "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in text_blocks(batches):
            ids, sizes = encoder.encode(texts_of(batch), end_id)
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int32()), _binary(ids.astype(kind), bounds)], ["doc_id", "n_tokens", "ids"]
            )

    coded = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tokenise, "doc_id bigint, n_tokens int, ids binary")
    return staged(coded, "token-ids"), kind


def _joined(column: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def count_ids(encoded: DataFrame, kind: np.dtype) -> np.ndarray:
    """How often each id occurs in all documents; one row for each id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(_joined(batch.column("ids"), kind), minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 0, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` with ``tokenizer``, append ``end_id`` to each, and write a token folder.

    NULL and empty texts hold the end id alone.  Rows with equal doc_ids lie next
    to each other; those without one come first.  An empty table gives tables without rows.
    """
    spark = docs.sparkSession
    encoded, kind = encode_documents(docs, tokenizer, end_id)
    lengths = code_lengths(count_ids(encoded, kind))
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, length int").coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(canonical_code(lengths))
    parts = shuffle_partitions(spark)
    bounds = np.unique(encoded.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)) if parts > 1 else np.zeros(0)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "ids"):
            sizes = batch.column("n_tokens").to_numpy().astype(np.int64)
            data, run_bytes, offsets = encode(_joined(batch.column("ids"), kind), sizes, code.value)
            firsts = np.concatenate(([0], np.cumsum(sizes)))
            within = np.arange(firsts[-1]) - np.repeat(firsts[:-1], sizes)
            marked = within % STRETCH == 0
            mark_bounds = np.concatenate(([0], np.cumsum((sizes + STRETCH - 1) // STRETCH)))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.float64)
            part = np.where(np.isnan(ids), 0, np.searchsorted(bounds, ids, side="right"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), batch.column("doc_id"), batch.column("n_tokens"),
                 _binary(offsets[marked].astype("<u8"), mark_bounds), _binary(data, run_bytes)],
                ["part", "doc_id", "n_tokens", "stretches", "data"],
            )

    columns = "part int, doc_id bigint, n_tokens int, stretches binary, data binary"
    ordered = encoded.mapInArrow(compress, columns).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id")
    blocks = ordered.mapInArrow(
        _blocks, "part int, block int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, sizes array<int>, stretches binary, data binary"
    )
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted documents into blocks; a block never crosses parts."""
    names = ["part", "block", "first_token", "n_tokens", "doc_ids", "sizes", "stretches", "data"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    part, block, first, rows, tokens = None, 0, 0, [], 0

    def closed() -> pa.RecordBatch:
        starts = np.cumsum([0] + [len(r["data"]) for r in rows[:-1]]) * 8
        stretches = [np.frombuffer(r["stretches"], "<u8") + np.uint64(s) for r, s in zip(rows, starts)]
        values = [part, block, first, tokens, [r["doc_id"] for r in rows], [r["n_tokens"] for r in rows],
                  np.concatenate(stretches).tobytes(), b"".join(r["data"] for r in rows)]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["part"] != part or tokens >= BLOCK_TOKENS):
                yield closed()
                block, first, rows, tokens = block + 1, first + tokens, [], 0
            if row["part"] != part:
                part, block, first = row["part"], 0, 0
            rows.append(row)
            tokens += row["n_tokens"]
    if rows:
        yield closed()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(f"{path}/code").toPandas()  # one row for each id of the vocabulary
    lengths = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.uint8)
    lengths[table["id"]] = table["length"]
    code = spark.sparkContext.broadcast(canonical_code(lengths))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                stretches = np.frombuffer(row["stretches"], "<u8")
                per_doc = (sizes + STRETCH - 1) // STRETCH
                lanes = np.full(len(stretches), STRETCH)
                lanes[np.cumsum(per_doc) - 1] = sizes - (per_doc - 1) * STRETCH
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(bounds[:-1] + row["start"]), pa.array(sizes),
                     _binary(decode(row["data"], stretches, lanes, code.value).astype("<u4"), bounds)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part, as many as there were shuffle partitions.
    offsets = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "part").select(
        (F.col("offset") + F.col("first_token")).alias("start"), "doc_ids", "sizes", "stretches", "data"
    )
    return placed.mapInArrow(expand, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def run_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all landed documents as a token folder, read it back, and list place, size and checksum of each."""
    path = new_folder(spark, "tokens")
    write_token_files(read_documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json", tokenizers), end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
