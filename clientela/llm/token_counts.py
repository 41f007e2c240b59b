"""Tokens per document, counted without a tokenizer call per text.

The distinct pieces of a block of texts are laid out as one ragged array of
symbols.  In every round each piece merges its lowest-ranked pair, all pieces
at once; what is left when no pair merges are the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import ddl, read_documents, text_blocks, texts_of, tokenizer_file
from .pretokens import Vocabulary, read_vocabulary, split_added, split_pieces

NEVER = np.iinfo(np.int64).max


def count_symbols(pieces: pa.BinaryArray, vocabulary: Vocabulary) -> np.ndarray:
    """Number of tokens of every piece."""
    bounds = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    counts = np.diff(bounds)
    symbols = vocabulary.byte_ids[data]
    owner = np.repeat(np.arange(len(pieces)), counts)
    while len(symbols) > 1:
        pairs = symbols[:-1] * vocabulary.size + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, pairs), len(vocabulary.pairs) - 1)
        known = (vocabulary.pairs[at] == pairs) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(known, vocabulary.ranks[at], NEVER), NEVER)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lengths = np.diff(starts, append=len(owner))
        lowest = np.minimum.reduceat(rank, starts)
        chosen = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != NEVER))
        # In a run such as "aaa" pairs overlap: take every other one from the left.
        new_run = np.diff(chosen, prepend=-2) != 1
        place = np.arange(len(chosen))
        chosen = chosen[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
        if not len(chosen):
            break
        symbols[chosen] = vocabulary.merged[at[chosen]]
        counts = counts - np.bincount(owner[chosen], minlength=len(counts))
        keep = np.repeat(lowest != NEVER, lengths)
        keep[chosen + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return counts


def count_tokens_of(texts: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """Number of tokens of every text; added tokens inside a text count one each."""
    parts, owner, tokens = split_added(texts, vocabulary.added_pattern)
    pieces = split_pieces(parts)
    counts = count_symbols(pieces.distinct, vocabulary)[pieces.which]
    per_part = np.bincount(pieces.text, weights=counts, minlength=len(parts)) + np.array([t != "" for t in tokens])
    return np.bincount(owner, weights=per_part, minlength=len(texts)).astype(np.int64)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document, repeated rows included.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file; it is read once
    and sent to the executors.  No begin or end tokens are added and nothing is
    cut off.  NULL and empty texts have no tokens.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(f.read()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            texts = texts_of(batch)
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(count_tokens_of(texts, shared.value))], ["doc_id", "n_bytes", "n_tokens"]
            )

    return docs.select("doc_id", "text").mapInArrow(count, f"{ddl(docs, 'doc_id')}, n_bytes bigint, n_tokens bigint")


def run_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Size and token count of every landed document, and whether it exceeds a context of ``limit`` tokens."""
    counted = count_tokens(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
