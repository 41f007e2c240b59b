"""Spelling groups against a comparison of all words with each other.

All texts are made up for the tests, misspellings included.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from clientela.llm import spelling_variants

SCHEMA = "doc_id bigint, text string, word string, mark string, n string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "w", "m", "n") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(texts, least_letters, least_times):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    seen = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: c for w, c in seen.items() if len(w) >= least_letters and c >= least_times}
    near = {w: sorted((-n[o], o) for o in n if one_edit(w, o)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n}


@pytest.mark.parametrize("symbols", [1, 3, 8])
def test_groups_equal_a_comparison_of_all_words(spark, symbols):
    draw = random.Random(symbols)
    base = ["".join(draw.choice("abcé") for _ in range(draw.randint(1, 7))) for _ in range(40)]
    texts = [None, "", " \n1", "É" * 9 + " ÷× " + "A" * 9]
    for _ in range(900):
        word = list(draw.choice(base[: draw.randint(1, 40)]))
        for _ in range(draw.choice([0, 0, 1, 2])):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "Bc", "é", "Ü"])
        texts.append(f"{''.join(word)} {draw.choice(base).upper()},{draw.choice(base)}")
    texts += texts[-20:]
    got = [tuple(r) for r in spelling_variants.group_spellings(documents(spark, texts), 3, 2, symbols).collect()]
    want = plain_groups(texts, 3, 2)
    assert len(got) == len(want) > 30 and set(got) == want
    assert sum(r[1] is not None for r in got) > 10


def test_chains_end_at_the_most_frequent_spelling(spark):
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb"]
    text = " ".join(w for i, w in enumerate(chain) for _ in range(3 << i))
    got = {r.word: r for r in spelling_variants.group_spellings(documents(spark, [text])).collect()}
    assert {r.root for r in got.values()} == {"abbbbb"}
    assert (got["aaaaaa"].form, got["aaaaaa"].form_n, got["abbbbb"].form, got["aaaabb"].n_near) == ("aaaaab", 6, None, 2)


def test_ties_go_to_the_smaller_word_and_long_words_are_compared(spark):
    long = "ab" * 20_000
    texts = ["hoose " * 3 + "house " * 6 + "goose " * 6, f"{long} " * 6 + f"{long}c " * 3]
    got = {r.word: r.form for r in spelling_variants.group_spellings(documents(spark, texts)).collect()}
    assert got == {"hoose": "goose", "house": None, "goose": None, long: None, long + "c": long}


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants.group_spellings(documents(spark, ["", None]).where("false")).collect() == []


def test_neighbourhood_holds_every_edit():
    draw = random.Random(4)
    number = lambda word: int(spelling_variants.neighbourhood(np.array([word], np.uint64), 3)[0][0])
    for length in range(1, 6):
        word = [draw.randint(1, 3) for _ in range(length)]
        edits = [word, *(word[:i] + word[i + 1 :] for i in range(length) if length > 1)]
        edits += [word[:i] + [s] + word[i + k :] for s in (1, 2, 3) for k in (0, 1) for i in range(length + 1 - k)]
        near = spelling_variants.neighbourhood(np.array([word], np.uint64), 3)[1][0]
        assert set(map(number, edits)) == set(near.tolist()) - ({0} if length == 1 else set())
