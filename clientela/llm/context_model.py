"""How likely texts are under a context-tree model of the other texts.

Every byte is told by eight yes-or-no decisions, each predicted from the bytes
before it.  For each context (the last 0 to ``depth`` bytes) and decision, the counts
of both answers give a Krichevsky-Trofimov estimate.  The tree of contexts is
weighted: a context's own estimate and the product of its children's weighted
estimates count half each, so that contexts of every depth are mixed by how well
they told the training texts.

The model is as large as the texts are varied, so it is never held in one place.  The levels
of long contexts are worked out for each last ``TOP`` bytes apart, those above as tables.

Texts are scored in blocks.  Each block asks once for its different words and byte runs, in one
row for each group of them, and meets the tables of that group in a sorted stream.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import read_documents, staged, text_blocks

#: Stands before the first and after the last byte of a text; it is no part of UTF-8.
EDGE = 0xFF
#: Bytes of text in a block, and byte runs handled at a time.
BLOCK = 12 << 20
SLICE = 1 << 21
#: Bytes of context whose longer contexts are worked out together, in one task.
TOP = 3
#: Groups into which byte runs are dealt, and as many for words; a prime, so that all bytes of a run count.
GROUPS = 4093

BLOCK_SCHEMA = (
    "block bigint, doc_ids array<{id}>, held array<boolean>, text_size int, texts binary, "
    "words array<binary>, word_counts array<bigint>, runs array<bigint>, run_counts array<bigint>"
)


def byte_runs(texts: list[bytes], depth: int) -> tuple[Iterator[tuple[int, np.ndarray]], np.ndarray, np.ndarray]:
    """Each byte of the texts and their ends with the ``depth`` bytes before it, as one number.

    Returned are slices (place of the first, numbers), and the places where each text starts
    and where it is over.  Places between two texts belong to neither.
    """
    data = np.frombuffer(bytes([EDGE]) * depth + b"".join(t + bytes([EDGE]) * max(depth, 1) for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + max(depth, 1))[:-1]]).astype(np.int64)
    total = len(data) - depth

    def slices() -> Iterator[tuple[int, np.ndarray]]:
        for a in range(0, total, SLICE):
            b = min(total, a + SLICE)
            numbers = np.zeros(b - a, np.int64)
            for k in range(depth + 1):
                numbers |= data[a + depth - k : b + depth - k].astype(np.int64) << (8 * k)
            yield a, numbers

    return slices(), starts, starts + sizes + 1


def count_runs(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The different byte runs of the texts, sorted, and how often each occurs."""
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    parts, starts, ends = byte_runs(texts, depth)
    found = []
    for first, numbers in parts:
        inside = np.zeros(len(numbers) + 1, np.int8)
        for places, step in ((starts, 1), (ends, -1)):
            np.add.at(inside, np.clip(places - first, 0, len(numbers)), step)
        found.append(np.unique(numbers[np.cumsum(inside[:-1]) > 0], return_counts=True))
    runs, which = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
    return runs, np.bincount(which, np.concatenate([n for _, n in found]), len(runs)).astype(np.int64)


def tokens_of(text: bytes) -> list[bytes]:
    """The words of a text, then its end as an empty word."""
    return [*text.split(), b""]


def count_block(texts: list[bytes], held: list[bool], depth: int) -> tuple[list[bytes], list[int], np.ndarray, np.ndarray]:
    """The different words and byte runs of some texts, each with its count in those that are not held out."""
    words: Counter[bytes] = Counter()
    for text, out in zip(texts, held):
        words.update(dict.fromkeys(tokens_of(text), 0) if out else tokens_of(text))
    runs, counts = count_runs([t for t, out in zip(texts, held) if not out], depth)
    others, _ = count_runs([t for t, out in zip(texts, held) if out], depth)
    everything = np.union1d(runs, others)
    times = np.zeros(len(everything), np.int64)
    times[np.searchsorted(everything, runs)] = counts
    return list(words), list(words.values()), everything, times


def dealt(words: list[bytes], runs: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Deal words and runs into groups: for both, the groups' numbers, where each starts, and the order of the items."""
    marks = np.array([-1 - zlib.crc32(w) % GROUPS for w in words], np.int64)
    for name, groups in (("words", marks), ("runs", runs % GROUPS)):
        order = np.argsort(groups, kind="stable")
        starts = np.flatnonzero(np.diff(groups[order], prepend=np.iinfo(np.int64).min))
        yield name, groups[order][starts], np.append(starts, len(order)), order


def _blocks(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    names = ["block", "doc_ids", "held", "text_size", "texts", "words", "word_counts", "runs", "run_counts"]
    for batch in text_blocks(batches, limit=BLOCK):
        held = batch.column("held").to_pylist()
        texts = [(t or "").encode().lower() for t in batch.column("text").to_pylist()]
        ids = batch.column(0)
        words, *counts = count_block(texts, held, depth)
        # The texts cross the network once more, so they are packed well.
        joined = bytes([EDGE]).join(texts)
        row = [
            pa.array([uuid.uuid4().int >> 65]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([held]),
            pa.array([len(joined)], pa.int32()), pa.array([pa.compress(joined, "zstd", asbytes=True)]), pa.array([words], pa.list_(pa.binary())),
            *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, pa.int64())) for x in counts),
        ]
        yield pa.RecordBatch.from_arrays(row, names)


def log_gamma(x, log=F.log):
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series after eight steps up; of columns or arrays."""
    steps = x
    for k in range(1, 8):
        steps = steps * (x + k)
    y = x + 8
    z = 1 / (y * y)
    series = (1 / 12 - z * (1 / 360 - z * (1 / 1260 - z / 1680))) / y
    return (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + series - log(steps)


def log_estimate(no, yes, log=F.log):
    """Logarithm of the Krichevsky-Trofimov estimate of a row of answers; of columns or arrays of doubles."""
    return log_gamma(no + 0.5, log) + log_gamma(yes + 0.5, log) - log_gamma(no + yes + 1.0, log) - math.log(math.pi)


def whole_contexts(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[pa.Table]:
    """Join batches sorted by ``context`` to tables of about ``rows`` rows that never part a context."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        contexts = batch.column("context").to_numpy()
        cut = int(np.searchsorted(contexts, contexts[-1]))
        if sum(b.num_rows for b in held) + cut >= rows and (cut or held[-1].column("context")[-1].as_py() != contexts[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


class Branches:
    """The levels of the tree from whole runs up to contexts of ``top`` bytes, for some of these contexts."""

    def __init__(self, runs: np.ndarray, times: np.ndarray, depth: int, top: int):
        byte = runs & 255
        self.answer = np.concatenate([byte >> 7 - i & 1 for i in range(8)])
        places = np.concatenate([runs >> 8 << 8 | 1 << i | byte >> 8 - i for i in range(8)])
        no, yes, below, self.levels = np.tile(times, 8) * (1 - self.answer), np.tile(times, 8) * self.answer, None, []
        for length in range(depth, top - 1, -1):
            # A place in the tree is a context and, in its lowest byte, a decision.
            places, which = np.unique(places & ((1 << 8 * length) - 1) << 8 | places & 255 if length < depth else places, return_inverse=True)
            no, yes = (np.bincount(which, x, len(places)) for x in (no, yes))
            weighted, own = np.where(no + yes > 0, log_estimate(no, yes, np.log), 0.0), np.ones(len(places))
            if below is not None:
                estimate, below = weighted, np.bincount(which, below, len(places))
                weighted = np.logaddexp(estimate, below) - math.log(2)
                own = np.exp(estimate - math.log(2) - weighted)
            self.levels.append((which, own, (yes + 0.5) / (no + yes + 1)))
            below = weighted
        self.places, self.no, self.yes, self.weighted, self.own = places, no, yes, weighted, own

    def values(self, p: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Decimal logarithm of the probability of every run's last byte.

        ``p`` is the probability of "yes" at each top place as far as it comes from contexts of up to ``top``
        bytes, ``rest`` the share left to longer ones.
        """
        for i in range(len(self.levels) - 1, 0, -1):
            (which, _, _), (_, own, likely) = self.levels[i], self.levels[i - 1]
            p, rest = p[which] + rest[which] * own * likely, rest[which] * (1 - own)
        p = p[self.levels[0][0]]
        return np.log10(np.where(self.answer == 1, p, 1 - p)).reshape(8, -1).sum(axis=0)


def _top_level(batches: Iterator[pa.RecordBatch], depth: int, top: int) -> Iterator[pa.RecordBatch]:
    for table in whole_contexts(batches):
        tree = Branches(table["run"].to_numpy(), table["n"].to_numpy(), depth, top)
        columns = [tree.places >> 8, (tree.places & 255).astype(np.int32), tree.no, tree.yes, tree.weighted, tree.own]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["context", "choice", "no", "yes", "weighted", "own"])


def _run_values(batches: Iterator[pa.RecordBatch], depth: int, top: int) -> Iterator[pa.RecordBatch]:
    for table in whole_contexts(batches):
        above, runs = table.filter(pc.is_null(table["run"])), table.filter(pc.is_valid(table["run"]))
        tree = Branches(runs["run"].to_numpy(), runs["n"].to_numpy(), depth, top)
        at = np.argsort(above["context"].to_numpy() << 8 | above["choice"].to_numpy())
        values = tree.values(above["p"].to_numpy()[at], above["rest"].to_numpy()[at])
        yield pa.RecordBatch.from_arrays([runs["run"].combine_chunks(), pa.array(values)], ["run", "value"])


def shortened(length: int) -> Column:
    """The last ``length`` bytes of ``context``."""
    return F.col("context").bitwiseAND(F.lit((1 << 8 * length) - 1).cast("bigint"))


def score_runs(runs: DataFrame, depth: int) -> DataFrame:
    """``value``, the decimal logarithm of the probability of the last byte of every ``run`` after the bytes before it.

    ``runs`` is a staged table of different runs with their count ``n`` in the training texts, which may be 0.
    """
    top = min(TOP, depth)
    keyed = runs.select(F.shiftright("run", 8).alias("context"), "run", "n").withColumn("context", shortened(top))
    level = keyed.repartition("context").sortWithinPartitions("context").mapInArrow(
        partial(_top_level, depth=depth, top=top), "context bigint, choice int, no double, yes double, weighted double, own double"
    )
    levels = [staged(level, "level")]
    for length in range(top - 1, -1, -1):
        sums = levels[-1].groupBy(shortened(length).alias("context"), "choice").agg(
            F.sum("no").alias("no"), F.sum("yes").alias("yes"), F.sum("weighted").alias("below")
        )
        estimate = F.when(F.col("no") + F.col("yes") > 0, log_estimate(F.col("no"), F.col("yes"))).otherwise(0.0)
        sums = sums.withColumn("estimate", estimate)
        more, less = F.greatest("estimate", "below"), F.least("estimate", "below")
        sums = sums.withColumn("weighted", more + F.log1p(F.exp(less - more)) - math.log(2))
        own = F.exp(F.col("estimate") - math.log(2) - F.col("weighted")).alias("own")
        levels.append(staged(sums.select("context", "choice", "no", "yes", "weighted", own), "level"))
    likely = (F.col("yes") + 0.5) / (F.col("no") + F.col("yes") + 1)
    mixed = levels.pop().select("context", "choice", (F.col("own") * likely).alias("p"), (1 - F.col("own")).alias("rest"))
    for length in range(top):
        child = levels.pop().select("context", "choice", "own", likely.alias("likely"), shortened(length).alias("parent"))
        # A context has at most 256 longer ones, so no key is frequent.
        mixed = child.join(mixed.withColumnRenamed("context", "parent"), ["parent", "choice"]).select(
            "context", "choice", (F.col("p") + F.col("rest") * F.col("own") * F.col("likely")).alias("p"),
            (F.col("rest") * (1 - F.col("own"))).alias("rest"),
        )
    # Each context's own results travel with its runs.
    both = keyed.unionByName(mixed, allowMissingColumns=True).repartition("context").sortWithinPartitions("context")
    return both.mapInArrow(partial(_run_values, depth=depth, top=top), "run bigint, value double")


def _questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and byte runs of each block, one row for each group."""
    for batch in batches:
        for i in range(batch.num_rows):
            items = {name: batch.column(name)[i].values for name in ("words", "runs")}
            for name, groups, starts, order in dealt(items["words"].to_pylist(), items["runs"].to_numpy()):
                lists = {n: pa.nulls(len(groups), pa.list_(x.type)) for n, x in items.items()}
                lists[name] = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), items[name].take(pa.array(order)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups), pa.repeat(batch.column("block")[i], len(groups)), *lists.values()], ["group", "block", *lists]
                )


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the questions of a stream sorted by group, where the known values of a group stand before its questions."""
    known: dict[str, pa.Table] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        asked = pc.is_valid(batch.column("block"))
        values, questions = pa.Table.from_batches([batch.filter(pc.invert(asked))]), batch.filter(asked)
        for kind, value in (("word", "n"), ("run", "value")):
            fresh = values.filter(pc.is_valid(values[kind])).select(["group", kind, value])
            table = pa.concat_tables([known[kind], fresh] if kind in known else [fresh]).combine_chunks()
            rows = questions.filter(pc.is_valid(questions.column(f"{kind}s")))
            if rows.num_rows:
                lists = rows.column(f"{kind}s")
                at = pc.index_in(lists.flatten(), value_set=table[kind].combine_chunks())
                ends = pa.array(np.cumsum([0, *pc.list_value_length(lists).to_pylist()]), pa.int32())
                found = {k: pa.nulls(rows.num_rows, pa.list_(t)) for k, t in (("n", pa.int64()), ("value", pa.float32()))}
                found[value] = pa.ListArray.from_arrays(ends, table[value].combine_chunks().take(at))
                yield pa.RecordBatch.from_arrays([rows.column("block"), rows.column("group"), *found.values()], ["block", "group", "counts", "values"])
            # Questions of the last group may go on in the next batch.
            known[kind] = table.filter(pc.equal(table["group"], batch.column("group")[-1]))


def _scores(batches: Iterator[pa.RecordBatch], depth: int, tokens: int, kinds: int) -> Iterator[pa.RecordBatch]:
    """The scores of a block's texts, from the values of its words and byte runs."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, held, answers = (batch.column(c)[i].values for c in ("doc_ids", "held", "answers"))
            size = batch.column("text_size")[i].as_py()
            texts = pa.decompress(batch.column("texts")[i].as_py(), size, "zstd", asbytes=True).split(bytes([EDGE]))
            words, _, runs, _ = count_block(texts, held.to_pylist(), depth)
            answers = answers.take(pc.sort_indices(answers.field("group")))
            times, own = np.zeros(len(words), np.int64), np.zeros(len(runs) + 1)
            (*_, word_order), (*_, run_order) = dealt(words, runs)
            times[word_order] = pc.fill_null(answers.field("counts").flatten(), 0).to_numpy()
            own[run_order] = answers.field("values").flatten().to_numpy()
            index, runs = dict(zip(words, np.log10(times + 1.0).tolist())), pa.array(runs)
            base, known, sizes = [], [], []
            for text in texts:
                found = [index[w] for w in tokens_of(text)]
                sizes.append(len(found))
                known.append(len(found) - found.count(0.0))
                base.append(math.fsum(found) - len(found) * math.log10(tokens + kinds + 1))
            parts, starts, ends = byte_runs(texts, depth)
            score = np.zeros(len(texts))
            for first, part in parts:
                # Places between two texts may hold runs that nobody asked for.
                at = pc.fill_null(pc.index_in(pa.array(part), value_set=runs), len(runs)).to_numpy()
                sums = np.concatenate([[0.0], np.cumsum(own[at])])
                score += sums[np.clip(ends - first, 0, len(part))] - sums[np.clip(starts - first, 0, len(part))]
            yield pa.RecordBatch.from_arrays(
                [ids, held, *(pa.array(x, pa.int64()) for x in (sizes, known, [tokens] * len(texts), [len(t) for t in texts])), pa.array(base, pa.float64()), pa.array(score)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "n_bytes", "base_score", "score"],
            )


def score_texts(docs: DataFrame, held_out: Column, depth: int = 5) -> DataFrame:
    """Score every text by a model of those for which ``held_out`` is false.  A-Z count as lower case.

    Returned per document:

    * ``score``: decimal logarithm of the probability of the text and its end under the context tree;
      ``bits_per_byte`` is the code length that follows from it, the end counted as a byte;
    * ``base_score``: the same for its words, each taken by itself with one added to every count;
    * ``n_tokens`` and ``n_known``: its words and its end, and those found in the training texts;
    * ``train_tokens``: words and ends of all training texts; ``n_bytes``: the length in UTF-8.

    NULL texts count as empty and NULL in ``held_out`` as false.  Repeated rows count each time.
    The chances of single bytes are rounded to seven digits before they are added.
    Without training texts every bit is even.  An empty table gives an empty result.  ``depth`` is 1 to 6.
    """
    if not 1 <= depth <= 6:
        raise ValueError("the depth must be 1 to 6")
    kind = docs.schema["doc_id"].dataType.simpleString()
    narrow = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held"), "text")
    blocks = staged(narrow.mapInArrow(partial(_blocks, depth=depth), BLOCK_SCHEMA.format(id=kind)), "blocks")

    def counted(values: str, counts: str, name: str) -> DataFrame:
        pairs = blocks.select(F.explode(F.arrays_zip(F.col(values).alias(name), F.col(counts).alias("n"))).alias("x"))
        return staged(pairs.groupBy(f"x.{name}").agg(F.sum("x.n").alias("n")), name)

    words = counted("words", "word_counts", "word")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    run_values = score_runs(counted("runs", "run_counts", "run"), depth)
    known = run_values.select("run", F.col("value").cast("float").alias("value"), (F.col("run") % GROUPS).alias("group")).unionByName(
        words.where("n > 0").select("word", "n", (-1 - F.crc32("word") % GROUPS).alias("group")),
        allowMissingColumns=True,
    )
    questions = blocks.select("block", "words", "runs").mapInArrow(
        _questions, "group bigint, block bigint, words array<binary>, runs array<bigint>"
    )
    stream = known.unionByName(questions, allowMissingColumns=True).repartition("group").sortWithinPartitions("group", "block")
    answers = stream.mapInArrow(_answers, "block bigint, group bigint, counts array<bigint>, values array<float>")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("group", "counts", "values")).alias("answers"))
    scored = blocks.select("block", "doc_ids", "held", "text_size", "texts").join(answers, "block").mapInArrow(
        partial(_scores, depth=depth, tokens=size.tokens, kinds=size.kinds),
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, n_bytes bigint, base_score double, score double",
    )
    return scored.withColumn("bits_per_byte", -F.col("score") * math.log2(10) / (F.col("n_bytes") + 1))


def run_context_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every landed document; about one in seven, chosen by its doc_id, is held out of the model."""
    number = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return score_texts(read_documents(spark, folder), F.crc32(number) % 7 == 2)
