"""Groups of words that differ by one letter, each led to its most frequent spelling.

To find all pairs within one edit without comparing all words, letters are first
mapped to a few symbols.  Two words within one edit are then within one edit as
reduced words too.  So every word emits all reduced words within one edit of its
own, which are few with so small an alphabet, and a join with the reduced
vocabulary gives the candidates.  These are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .common import staged, text_blocks

#: Characters of two and more bytes in UTF-8, except U+00C0 to U+00FF, whose first byte is C3.
OTHERS = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")
#: A-Z lower-cased; every other byte that is no part of a letter becomes a blank.
LOWER_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
#: Base of the polynomial that stands for a reduced word, modulo 2**64; odd, so that it can be divided by.
BASE = 0x9E3779B97F4A7C15
#: Different words that one task counts before it hands them on.
WORDS_HELD = 200_000
#: Longer words are named by their digest where they would be repeated for each of their variants.
LONGEST_NAME = 63


def letter_runs(text: bytes) -> list[bytes]:
    """The runs of Latin letters (A to Z, and U+00C0 to U+00FF) of a text in UTF-8, A-Z lower-cased."""
    return OTHERS.sub(b" ", text).translate(LOWER_LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def handed_on() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in text_blocks(batches):
        for text in batch.column("text").to_pylist():
            if text:
                counts.update(letter_runs(text.encode()))
        if len(counts) > WORDS_HELD:
            yield handed_on()
            counts.clear()
    yield handed_on()


def count_words(docs: DataFrame, least_letters: int = 5, least_times: int = 3) -> DataFrame:
    """Words of letters with at least that many letters and occurrences (``word``, ``n``), A-Z lower-cased."""
    counted = docs.select("text").mapInArrow(_count, "word string, n bigint").where(F.length("word") >= least_letters)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def reduced(letters: np.ndarray, symbols: int) -> np.ndarray:
    """Symbols 1 to ``symbols`` for code points, spread by a multiplicative hash."""
    return (letters.astype(np.uint64) * np.uint64(BASE) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def neighbourhood(words: np.ndarray, symbols: int, edits: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the reduced words (equally long rows of symbols), and of all reduced words within one edit.

    A reduced word s stands for the sum of ``s[i] * BASE**i`` modulo 2**64.  Chance
    agreements only add candidates.  The second array has a row for each word, with repeats.
    """
    rows, length = words.shape
    power = np.array([pow(BASE, i, 1 << 64) for i in range(length + 1)], np.uint64)
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    terms = words * power[:length]
    before = np.concatenate([np.zeros((rows, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1:]
    if not edits:
        return whole[:, 0], whole
    found = [whole, before[:, :-1] + (whole - before[:, 1:]) * inverse]  # itself, and without one letter
    for s in np.arange(1, symbols + 1, dtype=np.uint64):
        found.append(whole - terms + s * power[:length])  # another letter
        found.append(before + s * power + (whole - before) * np.uint64(BASE))  # one letter more
    return whole[:, 0], np.concatenate(found, axis=1)


def _by_length(words: list[str], block: int = 1 << 16) -> Iterator[tuple[list[int], np.ndarray]]:
    """Places and code points of equally long words, about ``block`` letters at a time."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, block // int(length))
        for i in range(0, len(places), step):
            part = places[i : i + step].tolist()
            yield part, np.frombuffer("".join(words[p] for p in part).encode("utf-32-le"), "<u4").reshape(-1, length)


def _marks(batches: Iterator[pa.RecordBatch], symbols: int) -> Iterator[pa.RecordBatch]:
    """Each word with the number of its reduced form."""
    for batch in batches:
        for part, letters in _by_length(batch.column("word").to_pylist()):
            own, _ = neighbourhood(reduced(letters, symbols), symbols, edits=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(pa.array(part)), pa.array(own.view(np.int64))], ["other", "mark"]
            )


def _variants(batches: Iterator[pa.RecordBatch], symbols: int) -> Iterator[pa.RecordBatch]:
    """The name of each word with the numbers of the reduced words within one edit that are no smaller than its own."""
    for batch in batches:
        for part, letters in _by_length(batch.column("word").to_pylist()):
            own, near = neighbourhood(reduced(letters, symbols), symbols)
            near.sort(axis=1)
            # A pair is found from the side with the smaller number.
            first = np.concatenate([np.ones((len(part), 1), bool), near[:, 1:] != near[:, :-1]], axis=1) & (near >= own[:, None])
            names = batch.column("name").take(pa.array(part)).take(pa.array(np.nonzero(first)[0]))
            yield pa.RecordBatch.from_arrays([names, pa.array(near[first].view(np.int64))], ["name", "mark"])


def near_words(words: DataFrame, symbols: int = 6) -> DataFrame:
    """All pairs of the staged table ``words`` that differ by one letter more, less or another: ``word``, ``other``, ``other_n``.

    Every pair stands in both directions.
    """
    long = F.length("word") > LONGEST_NAME
    name = F.when(long, F.sha2("word", 256)).otherwise(F.col("word")).alias("name")
    variants = words.select("word", name).mapInArrow(partial(_variants, symbols=symbols), "name string, mark bigint")
    own = words.select("word").mapInArrow(partial(_marks, symbols=symbols), "other string, mark bigint")
    digest = F.length("name") > LONGEST_NAME
    met = variants.join(own, (variants["mark"] == own["mark"]) & (digest | (F.levenshtein("name", "other", 1) == 1)))
    # Few candidates are left; those known by their digest are compared now.
    pairs = met.join(words.where(long).select(name, "word"), "name", "left").select(F.coalesce("word", "name").alias("word"), "other")
    pairs = pairs.where(F.levenshtein("word", "other", 1) == 1)
    both = pairs.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))))
    return both.select("col.*").distinct().join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def follow(forms: DataFrame) -> DataFrame:
    """``root`` of every ``word``: the last one reached over the links ``form``, which end and never meet in a circle.

    Each round doubles the steps taken, so a chain of n links takes about log2(n) rounds.
    """
    roots = staged(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = staged(roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "roots")
        roots = further.select("word", "root")
        if not further.where("beyond is not null").limit(1).count():
            return roots


def group_spellings(docs: DataFrame, least_letters: int = 5, least_times: int = 3, symbols: int = 6) -> DataFrame:
    """Every word of the texts with its more frequent spelling, if it has one.

    ``n`` is how often the word occurs, ``n_near`` how many words differ from it by one letter.
    ``form`` is the most frequent of these (ties: the smallest), if at least twice as frequent as
    the word, with ``form_n``; else NULL.  ``root`` is the word at the end of the chain of forms.

    NULL and empty texts have no words; repeated rows count each time; an empty table gives an
    empty result.  Only the column ``text`` is used.
    """
    words = staged(count_words(docs, least_letters, least_times), "words")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    stronger = -F.col("best.less") >= 2 * F.col("n")
    forms = staged(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(stronger, F.col("best.other")).alias("form"), F.when(stronger, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(follow(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
