"""Encoding and decoding with SentencePiece vocabularies, sharing work between words with a common prefix.

Texts are cut before every blank, and after words if the vocabulary allows it, where no piece can reach across.  The
distinct words of a block, marked by U+2581 for the blank, are visited in sorted
order, which is a depth-first walk of their trie.  For every prefix the walk keeps
the state of the best path to it (Viterbi), so a word costs only the characters
that it doesn't share with the word before.

For unigram vocabularies the best path has the highest sum of scores.  For
vocabularies of merges (BPE) it is the one that merging would give: a prefix has
exactly one last piece that fits the piece before it.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from .common import ddl, read_documents, text_blocks, texts_of, tokenizer_file

MARK = "▁"
#: A mark and what follows it, up to the next word; no piece holds a line feed, so lines are cut as well.
UNIT = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
#: The same for vocabularies in which no piece goes on after a Latin letter with anything but such letters: words end there as well.
LETTER, OTHER = "[A-Za-zÀ-ɏ]", f"[^A-Za-zÀ-ɏ{MARK}\n]"
LETTERS_END = re.compile(LETTER + OTHER)
SHORT_UNIT = re.compile(f"{MARK}*(?:{LETTER}+|{OTHER}+{LETTER}*)|{MARK}+|\n")
#: Words, and pairs of pieces, that a Python worker remembers.
REMEMBERED = 150_000
INFINITE = float("inf")


@dataclass(frozen=True)
class Pieces:
    """What a vocabulary file holds: ids and scores of text pieces, ids of bytes, and the text of every id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int] | None
    unknown: int
    texts: list[bytes]
    merges: bool


def read_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file.

    Scores that are whole numbers mark a vocabulary of merges, where the score
    is the order of merging.  Models that change texts before encoding, other than by
    marking blanks, are refused.
    """
    model = SentencePieceProcessor(model_file=path)
    probe = " A  éﬁ① b "
    if model.normalize(probe) != MARK + probe.replace(" ", MARK):
        raise ValueError("only models that leave texts as they are can be used")
    ids, scores, byte_ids, texts = {}, {}, {}, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            texts.append(piece.replace(MARK, " ").encode())
    if any(re.search(f"[^{MARK}]{MARK}|\n", p) for p in ids):
        raise ValueError("a piece reaches across a blank or a line feed")
    merges = all(s == int(s) for s in scores.values())
    return Pieces(ids, scores, [byte_ids[b] for b in range(256)] if byte_ids else None, model.unk_id(), texts, merges)


def merge(word: str, scores: dict[str, float]) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """Merge neighbours of ``word`` into the best-scored piece, leftmost first, until none is left.

    Also returns the two halves of every piece that was formed.
    """
    parts: list[str | None] = list(word)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    halves: dict[str, tuple[str, str]] = {}
    queue: list[tuple[float, int, str]] = []

    def offer(left: int) -> None:
        right = after[left] if left >= 0 else len(parts)
        if right < len(parts) and (score := scores.get(both := parts[left] + parts[right])) is not None:
            heapq.heappush(queue, (-score, left, both))

    for i in range(len(parts)):
        offer(i)
    while queue:
        _, left, both = heapq.heappop(queue)
        right = after[left]
        if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != both:
            continue
        halves[both] = (parts[left], parts[right])
        parts[left], parts[right] = both, None
        after[left] = after[right]
        if after[right] < len(parts):
            before[after[right]] = left
        offer(left)
        if before[left] >= 0:
            offer(before[left])
    return [p for p in parts if p is not None], halves


@dataclass
class WordEncoder:
    """Ids of marked words; what was found out about words and pairs of pieces is remembered within bounds."""

    pieces: Pieces
    known: dict[str, bytes] = field(default_factory=dict)
    halves: dict[str, tuple[str, str] | None] = field(default_factory=dict)
    pairs: dict[tuple[str, str], bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.lengths: dict[str, list[int]] = {}
        # Few pieces share their last three characters.  Where only a piece of two can end, its own text is the key.
        for tail, size in {(p[-3:], len(p)) for p in self.pieces.ids if len(p) > 1}:
            self.lengths.setdefault(tail, []).append(size)
        for tail, sizes in self.lengths.items():
            if len(tail) > 2 and tail[1:] in self.pieces.ids:
                sizes.append(2)
            sizes.sort(reverse=True)
        self.same = {p: p for p in self.pieces.ids}
        self.packed = {p: array("i", [i]).tobytes() for p, i in self.pieces.ids.items()}
        self.unit = UNIT if any(map(LETTERS_END.search, self.pieces.ids)) else SHORT_UNIT
        self.worst = min(self.pieces.scores.values(), default=0.0) - 10

    def _halves(self, piece: str) -> tuple[str, str] | None:
        if piece not in self.halves:
            formed = merge(piece, self.pieces.scores)[1] if len(piece) > 1 else {}
            self.halves[piece] = formed.get(piece)
        return self.halves[piece]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two pieces; nothing on the left always fits.

        Takes both apart again, latest merge first.  At each moment the two
        parts that touch must not merge before one of them is merged away.
        """
        scores, a, b = self.pieces.scores, left, right
        # Costs (negative scores) of the merges that end a and b; the lower cost is merged first.
        a_ends = b_ends = INFINITE
        found = True
        while left:
            cost = -scores.get(a + b, -INFINITE)
            if cost < a_ends and cost <= b_ends and cost < INFINITE:
                found = False
                break
            a_half, b_half = self._halves(a), self._halves(b)
            if a_half is None and b_half is None:
                break
            a_made = -scores[a] if a_half else -INFINITE
            b_made = -scores[b] if b_half else -INFINITE
            if a_made > b_made:
                a, a_ends = a_half[1], a_made
            else:
                b, b_ends = b_half[0], b_made
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = found
        return found

    def _packed_piece(self, piece: str) -> bytes:
        """The ids of a piece as bytes; those of characters that are no pieces aren't kept."""
        return self.packed.get(piece) or array("i", self._ids(piece)).tobytes()

    def _ids(self, piece: str) -> list[int]:
        """The id of a piece; a character that is none becomes its bytes, or the unknown id."""
        if piece in self.pieces.ids:
            return [self.pieces.ids[piece]]
        return [self.pieces.byte_ids[b] for b in piece.encode()] if self.pieces.byte_ids else [self.pieces.unknown]

    def _packed(self, path: Iterable[str]) -> bytes:
        return b"".join(map(self._packed_piece, path))

    def learn(self, words: list[str]) -> None:
        """Find the ids of sorted, distinct ``words``."""
        # One string object for each piece keeps what is remembered small.
        ids, scores, merges = self.same, self.pieces.scores, self.pieces.merges
        lengths, pairs = self.lengths, self.pairs
        last, total, previous = [""], [0.0], ""
        for word in words:
            if merges and MARK * 2 in word:  # runs of blanks are pieces of equal score, which only merging in order tells apart
                self.known[word] = self._packed(merge(word, scores)[0])
                continue
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1 :], total[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                char = chosen = word[end - 1]
                sizes = (end > 2 and lengths.get(word[end - 3 : end])) or lengths.get(word[end - 2 : end] if end > 1 else "", ())
                if merges:
                    for size in sizes:
                        if size <= end and (piece := ids.get(word[end - size : end])):
                            fits = pairs.get((last[end - size], piece))
                            if self.fits(last[end - size], piece) if fits is None else fits:
                                chosen = piece
                                break
                else:
                    best = total[end - 1] + scores.get(char, self.worst)
                    for size in sizes:
                        if size <= end and (piece := word[end - size : end]) in ids and total[end - size] + scores[piece] > best:
                            best, chosen = total[end - size] + scores[piece], piece
                    total.append(best)
                last.append(chosen)
            path, end = [], len(word)
            while end:
                path.append(last[end])
                end -= len(last[end])
            self.known[word] = self._packed(reversed(path))
            previous = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        units = [self.unit.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        words = set(chain.from_iterable(units))
        if len(self.known) + len(words) > REMEMBERED:  # common words are in nearly every block and stay
            self.known = {w: self.known[w] for w in words if w in self.known}
        self.learn(sorted(words - self.known.keys()))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, us)), np.int32) for us in units]


@lru_cache(maxsize=1)
def worker_encoder(shared: Broadcast) -> WordEncoder:
    """The encoder of a Python worker, which goes on with what it learned in earlier tasks."""
    return WordEncoder(shared.value)


def decode_ids(ids: list[int] | np.ndarray, pieces: Pieces) -> str:
    """The text of ``ids``, without the blank that encoding puts before it; broken characters become U+FFFD."""
    data = b"".join(map(pieces.texts.__getitem__, ids))
    return data.removeprefix(b" ").decode("utf-8", "replace")


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ``ids`` of every document; NULL and empty texts have no ids, repeated rows stay.

    ``model`` is the path of a SentencePiece file; it is read once and sent to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in text_blocks(batches):
            found = encoder.encode(texts_of(batch))
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in found])))
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"{ddl(docs, 'doc_id')}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for; NULL ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            flat, sizes = column.flatten().to_numpy(), [len(x) if x.is_valid else 0 for x in column]
            ends = np.cumsum(sizes)
            texts = [decode_ids(flat[e - n : e].tolist(), shared.value) for e, n in zip(ends, sizes)]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, f"{ddl(encoded, *encoded.columns)}, text string")


def encode_and_decode(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """doc_id, ``ids``, their number, and the md5 of the text that they decode to, for every document."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    decoded = decode_pieces(encode_pieces(docs, model), model)
    return decoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_ids"), F.md5("text").alias("text_md5"))


def run_piece_codec(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every landed document, with the digest of what they decode to."""
    return encode_and_decode(read_documents(spark, folder))
