"""Conversations formatted for training in windows of limited length, with DataFrame functions only.

Running sums of the turns' token counts place every turn on a line; the line is cut
into spans at turn ends.  Each window holds the conversation's system turn, the last
turns before the span as context, and the turns of the span.  Only assistant texts
of the span itself are marked for the loss, so each is learned once.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line
feed.  Where a text holds ``<|``, a backslash is put between the two characters, and one
more where there are some already, so control strings in texts can't be mistaken for
turns and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import shuffle_partitions
from .common import staged

START, STOP = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line feed inside a role.
LINE_FEED = "<|nl|>"
#: Tokens around a turn: both marks, the role and a line feed.
FRAME_TOKENS = 5
#: Up to six letters A-Z, or a single other character, but for a blank after something else.
PIECE = r"[A-Za-z]{1,6}|[^\sA-Za-z]|(?<=\s)\s|[^\S ]"


def same(left: str, right: str) -> Column:
    """Equality of two columns under which NULL equals NULL."""
    return F.col(left).eqNullSafe(F.col(right))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """A high estimate of a text's tokens: pieces of words, and every byte of characters beyond ASCII.

    Vocabularies of bytes never take more for Chinese, Russian or symbols, and hardly ever for English.
    """
    return (F.regexp_count(text, F.lit(PIECE)) + F.octet_length(text) - F.length(text)).cast("bigint")


def placed_turns(conversations: DataFrame, tokens: Column | None = None) -> DataFrame:
    """The turns with ``n`` (place in the conversation), ``tokens``, and ``start``, the tokens before each.

    Turns are ordered by turn, role and text.  Sums run over ranges of sorted rows, so a
    conversation of any length is spread over tasks; a small table with a row for each
    range carries them on.
    """
    spark = conversations.sparkSession
    order = ["conv_id", "turn", "role", "text"]
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    count = estimated_tokens(F.coalesce("text", F.lit(""))) if tokens is None else F.coalesce(tokens, F.lit(0)).cast("bigint")
    turns = conversations.select("conv_id", "turn", *texts, (count + FRAME_TOKENS).alias("tokens"))
    ranged = staged(
        turns.repartitionByRange(shuffle_partitions(spark), *order).withColumn("range", F.spark_partition_id()), "turns"
    )
    own = Window.partitionBy("range", "conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("start", F.coalesce(F.sum("tokens").over(own), F.lit(0))).withColumn("n", F.count(F.lit(1)).over(own))
    sums = staged(ranged.groupBy("range", "conv_id").agg(F.sum("tokens").alias("t"), F.count(F.lit(1)).alias("c")), "sums")
    # Only a conversation that goes on from one range to the next needs sums from before: one row for each range at most.
    cut = sums.groupBy(F.col("conv_id").alias("cut_id")).agg(F.count(F.lit(1)).alias("ranges")).where("ranges > 1")
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.join(F.broadcast(cut), same("conv_id", "cut_id")).select(
        F.col("conv_id").alias("c_id"), F.col("range").alias("c_range"),
        F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("t"), F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("c"),
    )
    joined = local.join(F.broadcast(carried), same("conv_id", "c_id") & (F.col("range") == F.col("c_range")), "left")
    return joined.select(
        "conv_id", "role", "text", "tokens",
        (F.col("start") + F.coalesce("t", F.lit(0))).alias("start"), (F.col("n") + F.coalesce("c", F.lit(0))).alias("n"),
    )


def chat_windows(conversations: DataFrame, budget: int = 2048, tokens: Column | None = None) -> DataFrame:
    """Windows of conversations: conv_id, ``first`` (place of the first new turn), ``text``, ``n_context``, ``tokens``, ``loss``.

    A conversation that fits ``budget`` tokens is one window.  Longer ones are cut where
    the running sum passes multiples of a quarter of the budget, so the new turns take half
    of it at most; a longer turn gets a window of its own and is never cut.  A system turn at the
    beginning is repeated in every window, and so are the turns before the window that fit in another
    quarter.  Where the system turn takes more than a quarter, a third of what it leaves replaces the quarter, and
    only a new turn that is longer than that can make a window exceed the budget.  A system turn that exceeds the budget
    by itself stands in the first window only.  ``n_context`` counts the repeated turns.  ``loss``
    lists ``start`` and ``end`` of each assistant text among the new turns, in characters.

    ``tokens`` gives the token count of each text if the table has it; else it is estimated, rather too high than too low.

    NULL texts and roles count as empty.  Repeated turns are turns of their own.  Empty
    tables give no windows.
    """
    turns = staged(placed_turns(conversations, tokens), "placed")
    is_system = (F.col("n") == 0) & (F.col("role") == "system") & (F.col("tokens") <= budget)
    left = budget - F.coalesce(F.max(F.when(is_system, F.col("tokens"))), F.lit(0))
    share = F.greatest(F.least(F.lit(budget // 4), F.floor(left / 3)), F.lit(1)).cast("bigint")
    long = turns.groupBy(F.col("conv_id").alias("long_id")).agg(F.sum("tokens").alias("all"), share.alias("share")).where(F.col("all") > budget).drop("all")
    cut = turns.join(long, same("conv_id", "long_id"), "left")
    own = F.when(F.col("share").isNull(), F.lit(0)).otherwise(
        2 * F.floor(F.col("start") / F.col("share")) + (F.col("tokens") > F.col("share")).cast("int")
    ).cast("bigint")
    new = staged(cut.withColumn("window", own).drop("long_id"), "cut")
    windows = staged(
        new.groupBy(F.col("conv_id").alias("w_id"), "window").agg(
            F.min("start").alias("begin"), F.min("n").alias("first"), F.min("share").alias("w_share")
        ).where("first > 0"),
        "windows",
    )

    def repeated(pairs: DataFrame) -> DataFrame:
        return pairs.select("conv_id", "role", "text", "tokens", "start", "n", "window", F.lit(False).alias("new"))

    system = repeated(new.where(is_system).drop("window").join(windows, same("conv_id", "w_id")))
    # A turn and the windows that repeat it lie in the same or in neighbouring shares of the line.
    near = new.where(~is_system).drop("window").withColumn("cell", F.explode(F.array(*[F.floor(F.col("start") / F.col("share")) + k for k in (0, 1)])))
    starts = windows.select("w_id", "window", "begin", "w_share", F.floor(F.col("begin") / F.col("w_share")).alias("w_cell"))
    history = repeated(near.join(
        starts, same("conv_id", "w_id") & (F.col("cell") == F.col("w_cell"))
        & (F.col("start") < F.col("begin")) & (F.col("start") >= F.col("begin") - F.col("w_share")),
    ))
    every = new.withColumn("new", F.lit(True)).select(*history.columns).unionByName(system).unionByName(history)

    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n"))
    written = every.select("conv_id", "window", F.struct(
        "n", "new", "tokens", head.alias("head"), escape(F.col("text")).alias("body"), (F.col("new") & (F.col("role") == "assistant")).alias("learn"),
    ).alias("turn"))
    grouped = written.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), empty.alias("loss")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["head"]) + F.length(t["body"]) + len(STOP)).alias("at"),
            F.when(t["learn"], F.concat(s["loss"], F.array(F.struct(
                (s["at"] + F.length(t["head"])).alias("start"), (s["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end")
            )))).otherwise(s["loss"]).alias("loss"),
        ), lambda s: s["loss"],
    )
    fresh = F.filter("turns", lambda t: t["new"])
    return grouped.select(
        "conv_id", fresh[0]["n"].alias("first"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(STOP))), "").alias("text"),
        (F.size("turns") - F.size(fresh)).alias("n_context"),
        F.aggregate("turns", F.lit(0).cast("bigint"), lambda s, t: s + t["tokens"]).alias("tokens"), spans.alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back, one row for each conversation.

    ``turns`` joins role, line feed, text and line feed of every new turn in order, ``n_turns`` counts
    them, ``learned`` joins the texts under the loss mask, and ``formatted_chars`` is the length of all windows.
    """
    pieces = F.slice(F.split("text", r"<\|im_end\|>\n"), F.col("n_context") + 1, F.size(F.split("text", r"<\|im_end\|>\n")) - 1 - F.col("n_context"))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece))
        name = F.substring(role, F.lit(len(START) + 1), F.length(role))
        return F.concat(unescape(F.replace(name, F.lit(LINE_FEED), F.lit("\n"))), F.lit("\n"), unescape(text), F.lit("\n"))

    learned = F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["end"] - s["start"])))
    part = F.struct("first", F.array_join(F.transform(pieces, turn), "").alias("turns"), F.array_join(learned, "").alias("learned"))
    read = windows.select("conv_id", part.alias("part"), F.size(pieces).alias("n"), F.length("text").alias("chars"))
    parts = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    return parts.select(
        "conv_id", "n_turns", F.array_join("parts.turns", "").alias("turns"), F.array_join("parts.learned", "").alias("learned"), "formatted_chars"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, read the windows back, and return digests of turns and learned texts."""
    back = read_windows(chat_windows(conversations))
    return back.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/conversations.parquet")
