"""Credentials in texts: fixed patterns, and values that would be hard to guess where a credential is named.

Three patterns find assignments to credential names, cloud access keys and
long hexadecimal strings.  Around further credential words ("passphrase is ..."),
the value is cut into words, dates, repeats, keyboard walks and free characters
so that the number of guesses an informed attacker needs is least.  Words are those that
several of the scanned documents use; other runs of letters cost as much as free
characters.  A value that still takes many guesses is reported as kind ``guess``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from functools import partial
from heapq import heappop, heappush
from math import log10

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import ddl, read_documents, staged, text_blocks, texts_of

ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")

CONTEXT = re.compile(
    r"""(?ai)(?<![a-z0-9])(?:pass(?:word|wd|phrase|code)|pwd|credentials?|secret|token|api[_ -]?key|private[_ -]?key)"""
    r"""["']?(?:\x20*(?:=>|[:=])\x20*|\x20+(?:is|was)\x20+)["']?([^\s"'`<>]{6,})"""
)
CONTEXT_WORDS = ("pass", "pwd", "credential", "secret", "token", "key")

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "guess")

#: Words that are tried first when passwords are guessed.
COMMON_WORDS = (
    "admin", "baseball", "batman", "changeme", "dragon", "football", "hello", "iloveyou", "letmein", "login",
    "master", "monkey", "pass", "password", "princess", "root", "secret", "shadow", "starwars", "sunshine",
    "superman", "test", "user", "welcome",
)
WORD = re.compile(r"(?a)[A-Za-z][a-z]{2,19}")
LETTERS = re.compile(r"[^\W\d_]+")
#: Most words in the list that is sent to every executor (a few MB in memory).
LISTED_WORDS = 50_000
#: Words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
DATE = re.compile(r"(?a)(?:19|20)\d\d([-/.]?)[01]\d\1[0-3]\d|[0-3]?\d([-/.])[01]?\d\2(?:19|20)?\d\d|(?:19|20)\d\d")
#: Longest text whose repeats are found.
REPEATED_CHARACTERS = 8
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
LONGEST_WALK = max(map(len, WALKS))
STEPS = {pair for row in WALKS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
WORD_COST, DATE_COST, WALK_COST, PIECE_COST = log10(LISTED_WORDS), log10(365 * 120), log10(50), 0.3


def _free_cost(char: str) -> float:
    """log10 of the characters tried at a place that follows no pattern."""
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    seen: Counter[str] = Counter()
    for batch in text_blocks(batches):
        for text in texts_of(batch):
            lower = text.lower()
            if any(w in lower for w in CONTEXT_WORDS):
                lower = CONTEXT.sub(" ", ASSIGN.sub(" ", lower))
            seen.update({w for w in LETTERS.findall(lower) if 3 <= len(w) <= 20 and w.isascii()})
        if len(seen) > COUNTED_WORDS:
            yield counted()
            seen.clear()
    yield counted()


def frequent_words(docs: DataFrame, min_documents: int = 3, limit: int = LISTED_WORDS) -> frozenset[str]:
    """The words of three to 20 letters a-z that most documents use, ``limit`` at most, each in ``min_documents`` or more.

    Values where a credential is named don't count, so a password in many copies is no word.
    Of words in equally many documents, all or none are taken.
    """
    counts = docs.select("text").mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    usual = staged(counts.where(F.col("n") >= min_documents), "words")
    total, least = 0, None
    for row in usual.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        total += row["words"]
        if total > limit:
            break
        least = row["n"]
    return frozenset(r["word"] for r in usual.where(F.col("n") >= least).collect()) if least else frozenset()


def _repeats(value: str) -> list[list[int]]:
    """Per period from 1 on and per place, how many characters from there on equal the one a period later."""
    runs = []
    for period in range(1, REPEATED_CHARACTERS + 1):
        run = [0] * (len(value) + 1)
        for i in range(len(value) - period - 1, -1, -1):
            run[i] = run[i + 1] + 1 if value[i] == value[i + period] else 0
        runs.append(run)
    return runs


def _patterned_ends(value: str, lower: str, at: int, words: Set[str], repeats: list[list[int]]) -> Iterator[tuple[int, float]]:
    """(end, cost) of the patterned spans of ``value`` that start at ``at``."""
    for rank, word in enumerate(COMMON_WORDS, 1):
        if lower.startswith(word, at):
            yield at + len(word), log10(rank + 1)
    if m := WORD.match(value, at):
        for end in range(at + 3, m.end() + 1):
            if lower[at:end] in words:
                yield end, WORD_COST
    if m := DATE.match(value, at):
        yield m.end(), DATE_COST
    for period, run in enumerate(repeats, 1):
        if run[at] >= period:
            times = run[at] // period + 1
            yield at + times * period, sum(map(_free_cost, value[at : at + period])) + log10(times)
            break
    end = at + 1
    while end < min(len(value), at + LONGEST_WALK) and (lower[end - 1], lower[end]) in STEPS:
        end += 1
        if end - at >= 3:
            yield end, WALK_COST + log10(end - at)


def guess_cost(value: str, enough: float = float("inf"), words: Set[str] = frozenset()) -> float:
    """log10 of the fewest guesses that reach ``value``, by its cheapest cut into patterned and free spans.

    The whole value is cut, however long.  The search ends early where every way on costs ``enough`` already; the
    least of these costs is returned then.  An empty value costs 0.
    """
    lower = "".join(c.lower() if c.isascii() else c for c in value)  # as long as the value
    repeats = _repeats(value)
    best = [0.0] + [float("inf")] * len(value)
    open_ends = [(0.0, 0)]  # costs of the ways that lead to a place or past it
    for i, char in enumerate(value):
        while open_ends[0][1] < i:
            heappop(open_ends)
        if open_ends[0][0] >= enough:
            return open_ends[0][0]
        ways = [(i + 1, _free_cost(char))]
        ways += [(end, cost + PIECE_COST) for end, cost in _patterned_ends(value, lower, i, words, repeats)]
        for end, cost in ways:
            if best[i] + cost < best[end]:
                best[end] = best[i] + cost
                heappush(open_ends, (best[end], end))
    return best[-1]


def find_spans(text: str, min_cost: float = 12.0, words: Set[str] = frozenset()) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential in ``text``, in code points, by start and kind.

    Values made of few of the lower-case ``words`` are easy to guess.
    """
    lower = text.lower()
    spans = []
    if any(w in lower for w in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(w in lower for w in CONTEXT_WORDS):
        found = sorted(s[1:] for s in spans)
        for m in CONTEXT.finditer(text):
            start, value = m.start(1), m[1].rstrip(".,;:!?)]}")
            end = start + len(value)
            if not any(a < end and start < b for a, b in found) and guess_cost(value, min_cost, words) >= min_cost:
                spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterator[pa.RecordBatch], words: Broadcast) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in text_blocks(batches):
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t, words=words.value)] for t in texts_of(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end) of every document, repeated rows included.

    NULL and empty texts have no spans; an empty table gives an empty result.
    """
    words = docs.sparkSession.sparkContext.broadcast(frequent_words(docs))
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, words=words), f"{ddl(docs, 'doc_id')}, spans array<struct<kind: string, start: int, end: int>>"
    )


def redact(text: str, mark: str = "[secret]", words: Set[str] = frozenset()) -> str:
    """``text`` with every credential replaced by ``mark``; spans that overlap are replaced together."""
    out, done = [], 0
    for _, start, end in find_spans(text, words=words):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def _redacted(batches: Iterator[pa.RecordBatch], words: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        texts = [t if t is None else redact(t, words=words.value) for t in batch.column("text").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the credentials in ``text`` replaced; the other columns as they were (NULL text stays NULL).

    A column ``n_chars`` is set to the length of the new text.
    """
    words = docs.sparkSession.sparkContext.broadcast(frequent_words(docs))
    out = docs.mapInArrow(partial(_redacted, words=words), docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed document, the number of finds of each pattern, their digest, and all spans as text."""
    found = scan_secrets(read_documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"] != "guess")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = map(number, KINDS)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
