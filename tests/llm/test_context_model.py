"""Context-tree scores against the recursive definition; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clientela.llm import context_model

SCHEMA = "doc_id bigint, text string, held boolean, block string, word string"


def documents(spark, texts, held):
    rows = [(i, t, i in held, "b", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lower(text):
    return (text or "").encode().lower()


class PlainTree:
    """The weighted tree of contexts of each decision, by the recursive definition."""

    def __init__(self, texts, depth):
        self.depth, self.counts, self.longer = depth, defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, choice, answer in self.decisions(text):
                for k in range(depth + 1):
                    self.counts[context[depth - k :], choice][answer] += 1
                    if k < depth:
                        self.longer[context[depth - k :], choice].add(context[depth - k - 1 :])

    def decisions(self, text):
        data = b"\xff" * self.depth + text + b"\xff"
        for i in range(self.depth, len(data)):
            choice = 1
            for k in range(7, -1, -1):
                answer = data[i] >> k & 1
                yield data[i - self.depth : i], choice, answer
                choice = 2 * choice + answer

    def estimate(self, context, choice):
        a, b = self.counts.get((context, choice), (0, 0))
        return math.exp(math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1)) / math.pi

    def weighted(self, context, choice):
        own = self.estimate(context, choice)
        if len(context) == self.depth:
            return own
        return own / 2 + math.prod(self.weighted(c, choice) for c in self.longer.get((context, choice), ())) / 2

    def chance(self, context, choice, answer, length=0):
        """Of an answer, given all training texts."""
        short = context[self.depth - length :]
        seen = self.counts.get((short, choice), (0, 0))
        likely = (seen[answer] + 0.5) / (sum(seen) + 1)
        if length == self.depth:
            return likely
        own = self.estimate(short, choice) / 2 / self.weighted(short, choice)
        return own * likely + (1 - own) * self.chance(context, choice, answer, length + 1)

    def score(self, text):
        return sum(math.log10(self.chance(*d)) for d in self.decisions(text))


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_scores_equal_the_recursive_definition(spark, depth):
    draw = random.Random(depth)
    texts = [None, "", " ", "é中😀", "ABAB abab"] + ["".join(draw.choice("aab c") for _ in range(draw.randint(0, 25))) for _ in range(20)]
    texts += texts[-3:]
    held = {1, 3, 7, 8, 20}
    train = [lower(t) for i, t in enumerate(texts) if i not in held]
    tree, words = PlainTree(train, depth), Counter(w for t in train for w in [*t.split(), None])
    got = {r.doc_id: r for r in context_model.score_texts(documents(spark, texts, held), F.col("held"), depth).collect()}
    assert len(got) == len(texts)
    for i, r in got.items():
        found = [words[w] for w in [*lower(texts[i]).split(), None]]
        base = sum(math.log10((c + 1) / (words.total() + len(words) + 1)) for c in found)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(found), sum(c > 0 for c in found), words.total())
        assert r.base_score == pytest.approx(base, abs=1e-9)
        assert r.score == pytest.approx(tree.score(lower(texts[i])), abs=1e-6)


def test_probabilities_of_the_next_byte_add_up_to_one(spark):
    runs = spark.createDataFrame([((97 << 8) | b, 3 * (b % 5 == 0)) for b in range(256)], "run bigint, n bigint")
    scores = context_model.score_runs(context_model.staged(runs), 1).collect()
    assert math.fsum(10**r.value for r in scores) == pytest.approx(1)


def test_log_gamma(spark):
    values = [0.5, 1.0, 1.5, 3.0, 17.5, 1e6, 1e12]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", context_model.log_gamma(F.col("x")).alias("y"))
    assert all(r.y == pytest.approx(math.lgamma(r.x), rel=1e-12, abs=1e-10) for r in rows.collect())


def test_texts_may_all_be_held_out_or_missing(spark):
    scores = context_model.score_texts(documents(spark, ["ab", ""], {0, 1}), F.col("held"), 2).collect()
    assert {r.doc_id: round(r.bits_per_byte, 5) for r in scores} == {0: 8.0, 1: 8.0}
    assert [r.base_score for r in scores] == [0, 0]
    assert context_model.score_texts(documents(spark, ["ab"], {}).where("false"), F.col("held")).collect() == []


def test_contexts_are_never_parted():
    batches = [pa.RecordBatch.from_pydict({"context": c}) for c in ([1, 1, 2], [2, 2], [2], [3], [], [3, 4, 5], [5])]
    tables = [t["context"].to_pylist() for t in context_model.whole_contexts(iter(batches), rows=2)]
    assert tables == [[1, 1], [2, 2, 2, 2], [3, 3, 4], [5, 5]]


def test_long_texts_are_counted_in_slices(monkeypatch):
    texts = [b"ab" * 40, b"", b"c" * 100]
    whole = context_model.count_runs(texts, 3)
    monkeypatch.setattr(context_model, "SLICE", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, context_model.count_runs(texts, 3)))
    assert whole[1].sum() == 80 + 100 + 3


def test_familiar_texts_are_likelier(spark):
    draw = random.Random(9)
    words = ["river", "stone", "walks", "under", "light", "green"]
    usual = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(40)]
    strange = "".join(draw.choice("qxzjvkw") for _ in range(300))
    texts = usual + [strange]
    got = {r.doc_id: r for r in context_model.score_texts(documents(spark, texts, {0, 40}), F.col("held")).collect()}
    assert got[0].bits_per_byte < 1 < 6 < got[40].bits_per_byte
