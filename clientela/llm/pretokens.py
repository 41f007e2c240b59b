"""Texts cut into the pieces within which byte-level BPE merges, as ragged arrays.

The pieces are those of the usual byte-level split: contractions, runs of
letters, of digits and of other characters with a space before them, and white
space.  The cut works on arrays of code points, without a loop over pieces.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

LETTER, DIGIT, OTHER, SPACE, END = range(5)
WHITE_SPACE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[list(WHITE_SPACE)] = SPACE
    return table


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the rest take the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Pieces:
    """The pieces of some texts: ``which`` piece of ``distinct`` (bytes) each is, and the ``text`` that holds it."""

    distinct: pa.BinaryArray
    which: np.ndarray
    text: np.ndarray


def split_pieces(texts: list[str]) -> Pieces:
    """Cut ``texts`` into pieces; every character of every text is in exactly one."""
    line = "\0".join(texts) + "\0"
    points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    kind = character_classes()[points]
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind[stops] = END
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    after_blank = np.roll(points, 1) == 32
    after_blank[0] = False
    run = kind != before
    run[0] = True
    begins = run & ~((kind < SPACE) & after_blank)
    # The last white space before a word is a piece of its own, or joins the word if it is a blank.
    begins |= (kind == SPACE) & (after < SPACE)
    begins |= kind == END
    marks = np.flatnonzero((points == 39) & begins & (after == LETTER))
    if len(marks):
        padded = np.concatenate((points, np.zeros(2, np.uint32)))
        first, second = padded[marks + 1], padded[marks + 2]
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = np.zeros(len(marks), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (first == ord(a)) & (second == ord(b))
        begins[marks[one | two] + 1] = False
        rest = np.concatenate((marks[one] + 2, marks[two] + 3))
        begins[rest[kind[rest] == LETTER]] = True
    starts = np.flatnonzero(begins)
    width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    offsets = np.concatenate(([0], np.cumsum(width)))
    bounds = np.append(offsets[starts], offsets[-1]).astype(np.int64)
    data = pa.py_buffer(line.encode())
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), data])
    coded = values.dictionary_encode()
    inside = kind[starts] != END
    return Pieces(coded.dictionary, coded.indices.to_numpy()[inside], np.searchsorted(stops, starts[inside]))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: ids of single bytes, merges by rank, and tokens matched before the cut."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    size: int
    added: dict[str, int]

    @property
    def added_pattern(self) -> re.Pattern | None:
        words = sorted(self.added, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, words))) if words else None


def read_vocabulary(text: str) -> Vocabulary:
    """The vocabulary in the JSON ``text`` of a tokenizer file; other kinds of tokenizer are refused."""
    spec = json.loads(text)
    model, cut = spec["model"], spec["pre_tokenizer"] or {}
    usual = model["type"] == "BPE" and cut.get("type") == "ByteLevel" and not cut["add_prefix_space"]
    if not usual or spec["normalizer"] or model.get("ignore_merges") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    ids = model["vocab"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    size = max(ids.values()) + 1
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs, kind="stable")
    return Vocabulary(
        np.array([ids[c] for c in byte_characters()]), pairs[order], order.astype(np.int64),
        np.array([ids[a + b] for a, b in merges])[order], size, {t["content"]: t["id"] for t in spec["added_tokens"]},
    )


def split_added(texts: list[str], pattern: re.Pattern | None) -> tuple[list[str], np.ndarray, list[str]]:
    """Cut added tokens out of ``texts``: the parts, the text of each part, and the token after it ('' at a text's end)."""
    parts, owner, tokens = [], [], []
    for i, text in enumerate(texts):
        at = 0
        for m in pattern.finditer(text) if pattern else ():
            parts.append(text[at : m.start()])
            owner.append(i)
            tokens.append(m[0])
            at = m.end()
        parts.append(text[at:])
        owner.append(i)
        tokens.append("")
    return parts, np.array(owner, np.int64), tokens
