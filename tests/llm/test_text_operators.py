"""Operators on documents: counts, fingerprints, benchmark passages, secrets and quality.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from clientela.llm import decontamination, near_duplicates, quality_model, quality_rules, secret_scan
from clientela.llm.common import staged

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, mark string, _note string"


def documents(spark, texts):
    """Documents with ids from 0, and columns whose names operators might use themselves."""
    rows = [(i, t, "en", "s0", len(t or ""), "m", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_documents(spark):
    """Nulls in every column, empty and white texts, repeated rows and a very long text."""
    rows = [
        (None, None, None, None, None, None, None), (1, "", "en", "s", 0, "", ""), (2, " \n\t ", None, "s", 4, "", ""),
        (3, "same text " * 30, "en", None, 300, "", ""), (3, "same text " * 30, "en", None, 300, "", ""),
        (4, "word " * 200_000, "en", "s", 1_000_000, "", ""), (5, "ab\0c 😀 <|endoftext|>", "en", "s", 20, "", ""),
    ]
    return spark.createDataFrame(rows, SCHEMA)


FILTERS = {
    "quality": quality_rules.keep_good_documents,
    "near duplicates": near_duplicates.keep_one_per_group,
    "contaminated": lambda d: decontamination.drop_contaminated(d, d.selectExpr("doc_id as item_id", "text").where("doc_id = 5")),
    "secrets": secret_scan.redact_secrets,
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns_with_names_of_their_own(spark, name):
    docs = odd_documents(spark).selectExpr("*", "'own' as _key", "'other' as _KEY_")
    kept = FILTERS[name](docs)
    assert kept.columns == docs.columns
    assert {r._key for r in kept.collect()} <= {"own"} and dict(kept.dtypes)["_KEY_"] == "string"


@pytest.mark.parametrize("name", FILTERS)
def test_filters_take_odd_and_empty_tables(spark, name):
    docs = odd_documents(spark)
    assert FILTERS[name](docs).columns == docs.columns
    FILTERS[name](docs).collect()
    assert FILTERS[name](docs.where("false")).collect() == []


def test_quality_counts_equal_plain_counting(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a", "b", "cd", " ", " ", "\n", "#", "é", "\xa0"]) for _ in range(n)) for n in range(120)]
    for r in quality_rules.quality_verdicts(documents(spark, texts)).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(covered)
        )
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_quality_rules_reject_what_stands_out(spark):
    draw = random.Random(2)
    words = ["river", "stone", "walks", "under", "light", "green", "seven", "house", "quiet", "paper"]
    usual = [" ".join(draw.choice(words) + str(draw.randrange(1000)) for _ in range(80)) for _ in range(60)]
    loud = [t.upper() for t in usual[:3]] + [t.replace(" ", "### ") for t in usual[3:6]]
    kept = {r.doc_id for r in quality_rules.keep_good_documents(documents(spark, usual + loud)).collect()}
    assert kept == set(range(60))


def test_thresholds_mix_exact_quantiles_by_group_size(spark):
    draw = random.Random(8)
    sizes = {("en", "a"): 300, ("en", "b"): 7, ("de", "a"): 40, (None, None): 1}
    rows = [(*group, draw.randint(3, 9)) for group, n in sizes.items() for _ in range(n)]
    texts = spark.createDataFrame([(i, " ".join(["w" * length] * 60), lang, source) for i, (lang, source, length) in enumerate(rows)],
                                  "doc_id bigint, text string, lang string, source string")
    counted = quality_rules.with_counts(texts, "doc_id", "lang", "source")
    got = {(r.own_lang, r.own_source): r.limits.word_length_high for r in quality_rules.group_thresholds(counted).collect()}

    def bound(lengths):
        low, middle = np.quantile(lengths, [0.25, 0.5], method="inverted_cdf")
        return middle + 6 * max(middle - low, quality_rules.RATES["word_length"].least_spread / 2), len(lengths)

    def mix(own, general):
        return (own[0] * own[1] + general * 200) / (own[1] + 200)

    overall = bound([r[2] for r in rows])[0]
    assert got.keys() == sizes.keys()
    for lang, source in sizes:
        language = mix(bound([r[2] for r in rows if r[0] == lang]), overall)
        assert got[lang, source] == pytest.approx(mix(bound([r[2] for r in rows if r[:2] == (lang, source)]), language))


def test_groups_equal_all_pairs(spark):
    draw = random.Random(3)
    base = [draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(300)]
    texts = ["", " ", "one", "One", "one two"]
    for _ in range(60):
        base = list(base)
        base[draw.randrange(300)] = draw.choice("xyz")
        texts.append(" ".join(base))
    texts += texts[10:14]
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    marks = [near_duplicates.simhash(near_duplicates.shingle_hashes(t, 3)) % (1 << 64) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (marks[a] ^ marks[b]).bit_count() <= 2:
                    root[a] = min(root[a], root[b])
    assert [got[i].component_id for i in range(len(texts))] == root
    assert len(set(root)) > 4
    kept = {r.doc_id for r in near_duplicates.keep_one_per_group(documents(spark, texts)).collect()}
    assert kept == set(root)


def test_unrelated_texts_stay_without_ids_of_their_own(spark):
    texts = ["river stone walks under light", "green seven house quiet paper", "one two three four five"]
    rows = [(i, t, "en", "s", 0, "", "") for i in (None, 7) for t in texts[:2] * 2] + [(8, texts[2], "en", "s", 0, "", "")] * 2
    unnamed = spark.createDataFrame(rows[:4] + rows[8:], SCHEMA)
    assert sorted(r.text for r in near_duplicates.keep_one_per_group(unnamed).collect()) == sorted(texts)
    shared = spark.createDataFrame(rows[4:], SCHEMA)
    assert sorted(r.text for r in near_duplicates.keep_one_per_group(shared).collect()) == sorted(texts)


def test_fingerprint_bits_are_a_majority():
    import xxhash

    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in ("a b c", "b c d", "c d e", "d e f")]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert near_duplicates.simhash(near_duplicates.shingle_hashes("A b\tC d\n e f", 3)) % (1 << 64) == want


def test_a_long_chain_is_one_group(spark):
    links = spark.createDataFrame([((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)] + [(200, 300)], "a bigint, b bigint")
    roots = {r.node: r.root for r in near_duplicates.connected_groups(links).collect()}
    assert {roots[i] for i in range(101)} == {0} and roots[300] == 200


@pytest.mark.parametrize("window", [1, 4, 13])
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_benchmark_hits_equal_plain_search(spark, window, broadcast_bytes):
    draw = random.Random(window)
    items = [" ".join(draw.choice("abcde") for _ in range(n)) for n in (0, 1, 3, 8, 13, 14, 30)]
    texts = [None, "", "É a"] + [", ".join(draw.choice("ABcde") for _ in range(draw.randint(0, 40))) + items[draw.randrange(2, 7)].upper() for _ in range(40)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for r in decontamination.contamination(documents(spark, texts), bench, window=window, broadcast_bytes=broadcast_bytes).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        hit, found = set(), set()
        for i, item in enumerate(map(str.split, items)):
            size = min(window, len(item))
            for k in range(len(item) - size + 1 if size else 0):
                for p in range(len(words) - size + 1):
                    if words[p : p + size] == item[k : k + size]:
                        hit |= set(range(p, p + size))
                        found.add(str(i))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_whole_texts_are_not_shuffled_for_a_large_benchmark(spark, monkeypatch):
    bench = spark.createDataFrame([(1, "a b c d e f g h i j k l m n o p")], "item_id bigint, text string")
    plans = []

    def written(df, name="stage"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, name)

    windows = staged(decontamination.item_windows(bench))
    monkeypatch.setattr(decontamination, "staged", written)
    written(decontamination.find_windows(documents(spark, ["x a b c d e f g h i j k l m n"] * 3), windows, broadcast_bytes=0))
    assert len(plans) == 3  # seeds, finds and the windows themselves
    # What an exchange passes on is listed by the node below it.
    nodes = "\n".join(plans).split("\n")
    below = [nodes[i + 1] for i, node in enumerate(nodes) if "Exchange hashpartitioning" in node]
    assert below and not any(", words#" in node for node in below)


def test_an_empty_benchmark_hits_nothing(spark):
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.n_hit for r in decontamination.contamination(documents(spark, ["a b"]), bench).collect()] == [0]


def test_secrets_of_every_kind():
    hexa = "0123456789abcdef" * 2
    text = f'PASSWORD = "abcdefgh1" pwd: short token=abc {hexa} AKIA{"B" * 12} passphrase is x7$Kq!9vZ#2m, the secret is sunshine'
    kinds = [(k, text[a:b]) for k, a, b in secret_scan.find_spans(text)]
    assert kinds == [("assign", 'PASSWORD = "abcdefgh1'), ("hex", hexa), ("access", "AKIA" + "B" * 12), ("guess", "x7$Kq!9vZ#2m")]
    assert secret_scan.redact(f"a token={hexa} b") == "a [secret] b"


def test_only_words_of_the_documents_are_easy_to_guess(spark):
    # Made-up passwords that can be pronounced, one of them in many copies.
    secrets = ["tolamerinkub", "wadorimesunalipe"]
    texts = ["A correct horse is here"] * 4 + ["The passphrase is correcthorse"] + [f"pwd: {secrets[0]}"] * 5 + [f"the passphrase is {secrets[1]}."]
    docs = documents(spark, texts)
    assert secret_scan.frequent_words(docs) == {"correct", "horse", "here"}
    assert secret_scan.frequent_words(docs, limit=2) == frozenset()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {i: [s for s in secrets if s in t] for i, t in enumerate(texts)}
    assert not any(s in r.text for r in secret_scan.redact_secrets(docs).collect() for s in secrets)


def test_guess_cost_is_the_least_over_all_cuts():
    """Every way to cut a short value is tried."""

    def least(value):
        if not value:
            return 0.0
        ways = [secret_scan._free_cost(value[0]) + least(value[1:])]
        for end, cost in secret_scan._patterned_ends(value, value.lower(), 0, frozenset(), secret_scan._repeats(value)):
            ways.append(cost + secret_scan.PIECE_COST + least(value[end:]))
        return min(ways)

    # Values without letters, so that a span's pattern doesn't depend on where the rest begins.
    for value in ("19990101", "7777#12345", "$$$$$$", "12-12-2020!", "9#8#9#8#"):
        assert secret_scan.guess_cost(value) == pytest.approx(least(value))
    assert secret_scan.guess_cost("password1") < secret_scan.guess_cost("pqzvxrwkd")
    assert secret_scan.guess_cost("") == 0


def test_long_values_are_priced_whole():
    """The values are made up for the test."""
    for n in (200, 570, 5000):
        assert secret_scan.find_spans("pwd: " + "*" * n) == []
        assert secret_scan.guess_cost("#!" * n) < 12
    assert secret_scan.find_spans("pwd: " + "*" * 5000 + "x9Kq#7vLz2Qp") == [("guess", 5, 5017)]
    cheap_end = "x9Kq#7vLz2Qp" + "*" * 5000
    assert 12 <= secret_scan.guess_cost(cheap_end, 12) <= secret_scan.guess_cost(cheap_end)


def test_quality_scores_on_held_out_rows(spark):
    draw = random.Random(5)
    good = [" ".join(f"{draw.choice('abcdefgh')}{draw.randrange(10**4):x}" for _ in range(draw.randint(20, 90))) for _ in range(300)]
    bad = ["BUY NOW!! " * draw.randint(10, 50) for _ in range(100)]
    docs = documents(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)] + [(1, None)], "doc_id bigint, quality int")
    scores = quality_model.score_quality(docs, labels).collect()
    held = [r for r in scores if r.held_out and r.doc_id < 400]
    assert len(scores) == 402 and len(held) > 40
    assert all(0 <= r.score <= 1 for r in scores)
    assert sum(r.predicted == int(r.doc_id < 300) for r in held) >= 0.98 * len(held)
    unlabelled = quality_model.score_quality(docs, labels.where("false")).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_isotonic_shares_never_fall():
    raw, share = quality_model.isotonic(np.arange(5.0), np.array([0.0, 2, 1, 3, 3]), np.full(5, 3.0))
    assert share.tolist() == [0.0, 0.5, 1.0] and raw.tolist() == [0.0, 1.5, 3.5]
