"""Conversations from trees of replies.

Messages form trees through the messages that they answer. Every path from a
tree's first message to one without a reply is a branch. Branches are ranked by
their messages' summed scores, and each chosen branch becomes one conversation.

All paths are enumerated by joining the table of messages with itself. Each round
doubles the distance that every message looks back, so even a branch of thousands
of messages takes few rounds. Along the way each message learns its tree, its
place in the branch, the score so far and where its text will stand. Only these
numbers are joined; texts move once the branches are chosen.

A conversation is written turn by turn as ``<|turn|>role<|text|>text<|end|>`` and a
line break. In roles and texts, a backslash is doubled and ``<|`` becomes ``<\\|``,
so a text can't end its turn or pose as another one, and ``read_turns`` gives
exactly what went in. The loss mask covers the texts of the trained role.

Defined results for odd input: NULL texts and roles count as empty, NULL scores as
zero, and NULL thread ids name one thread; an answer to a message that isn't there
begins a tree of its own; of messages that repeat an id in a thread one stays (the
first by the message answered, role and text); messages without an id and messages
that answer each other in a circle belong to no tree and are left out; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialflow.llm.components import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


def escaped(value: Column) -> Column:
    """``value`` without any control string, reversibly."""
    return F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(value: Column) -> Column:
    return F.regexp_replace(value, r"(?s)\\(.)", "$1")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|end\|>\n")
    whole = F.slice(turns, 1, F.size(turns) - 1)            # nothing follows the last end
    return F.transform(whole, lambda turn: F.struct(
        unescaped(F.substring_index(F.substring_index(turn, TEXT, 1), TURN, -1)).alias("role"),
        unescaped(F.substring_index(turn, TEXT, -1)).alias("text")))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda span: unescaped(
        F.substring(formatted, span["start"] + 1, span["end"] - span["start"]))), "")


def prepared(messages: DataFrame) -> DataFrame:
    """``messages`` with the columns that the operator works on, NULLs replaced."""
    role, text = (escaped(F.coalesce(F.col(name).cast("string"), F.lit(""))) for name in ("role", "text"))
    turn = F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))
    trained = F.col("role").eqNullSafe(TRAINED_ROLE)
    return messages.select("thread_id", "message_id", "parent_id", "score", turn.alias("turn"),
                           F.when(trained, F.char_length(text)).alias("trained_chars"))


def in_thread(other: str, message: str) -> Column:
    """Join condition: the right side's message ``other`` is the left side's ``message``."""
    return F.col("thread_id").eqNullSafe(F.col("other_thread")) & (F.col(message) == F.col(other))


def look_back(spark: SparkSession, messages: DataFrame) -> list[DataFrame]:
    """The messages after each round of doubling: ``above`` is the message that a
    message looks at, NULL once it has passed the first one. ``first_id``,
    ``place``, ``total`` and ``chars`` hold for the messages below ``above``."""
    rounds = [stored(spark, messages.select(
        "thread_id", "message_id", F.col("parent_id").alias("above"), F.col("message_id").alias("first_id"),
        F.lit(1).cast("long").alias("place"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
        F.char_length("turn").cast("long").alias("chars")), "replies")]
    rows = rounds[0].count()
    while not rounds[-1].where("above is not null").isEmpty():
        if 2 ** (len(rounds) - 1) > rows:                   # no branch is that long: a circle
            break
        now = rounds[-1]
        seen = now.select(F.col("thread_id").alias("other_thread"), F.col("message_id").alias("other_id"),
                          *[F.col(name).alias(f"other_{name}") for name in ("above", "first_id", "place", "total", "chars")])
        sums = [(F.col(name) + F.coalesce(f"other_{name}", F.lit(0))).alias(name) for name in ("place", "total", "chars")]
        further = now.where("above is not null").join(seen, in_thread("other_id", "above"), "left").select(
            "thread_id", "message_id", F.col("other_above").alias("above"),
            F.coalesce("other_first_id", "first_id").alias("first_id"), *sums)
        rounds.append(stored(spark, further.union(now.where("above is null")), "replies"))
    return rounds


def choose_branches(placed: DataFrame, replies: DataFrame, best: int | None) -> DataFrame:
    """The last message (``leaf_id``) of the ``best`` branches of each tree, with
    the branch's ``rank`` and ``score``; equal scores go to the smaller id."""
    answered = replies.where("above is not null").select(
        F.col("thread_id").alias("other_thread"), F.col("above").alias("other_id")).distinct()
    order = Window.partitionBy("thread_id", "first_id").orderBy(F.desc("total"), "message_id")
    ranked = (placed.join(answered, in_thread("other_id", "message_id"), "left_anti")
              .withColumn("rank", F.row_number().over(order)))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return ranked.select("thread_id", F.col("message_id").alias("leaf_id"), "rank", F.col("total").alias("score"))


def messages_of(branches: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """``branches`` once for each of their messages, in ``message_id``.

    The rounds are followed from the farthest look back to the nearest. Every
    distance is one sum of powers of two, so each message is reached once.
    """
    reached = branches.withColumn("message_id", F.col("leaf_id"))
    for messages in reversed(rounds):
        above = messages.where("above is not null").select(
            F.col("thread_id").alias("other_thread"), F.col("message_id").alias("other_id"), "above")
        reached = (reached.join(above, in_thread("other_id", "message_id"), "left")
                   .select(*branches.columns, F.explode(F.array_compact(F.array("message_id", "above"))).alias("message_id")))
    return reached


def format_prepared(spark: SparkSession, messages: DataFrame, best: int | None) -> DataFrame:
    """The result of ``format_branches`` for stored messages with unique ids."""
    rounds = look_back(spark, messages)
    placed = rounds[-1].where("above is null")              # without circles
    branches = choose_branches(placed, rounds[0], best)
    other = [F.col("thread_id").alias("other_thread"), F.col("message_id").alias("other_id")]
    members = (messages_of(branches, rounds[:-1])
               .join(placed.select(*other, "place", F.col("chars").alias("end")), in_thread("other_id", "message_id"))
               .drop("other_thread", "other_id"))
    last = F.col("end") - len(END)
    loss = F.when(F.col("trained_chars").isNotNull(), F.struct(
        (last - F.col("trained_chars")).alias("start"), last.alias("end")))
    turns = F.array_sort(F.collect_list(F.struct("place", "turn", loss.alias("loss"))))
    return (members.join(messages.select(*other, "turn", "trained_chars"), in_thread("other_id", "message_id"))
            .groupBy(*branches.columns).agg(turns.alias("turns"))
            .select(*branches.columns, F.size("turns").alias("n_turns"),
                    F.array_join(F.col("turns.turn"), "").alias("formatted"),
                    F.array_compact(F.col("turns.loss")).alias("loss_spans")))


def format_branches(spark: SparkSession, messages: DataFrame, best: int | None = 1) -> DataFrame:
    """The ``best`` branches (None: all) of every tree as conversations.

    ``messages`` has ``thread_id``, ``message_id`` (unique in its thread),
    ``parent_id`` (the message answered, NULL for a first one), ``role``,
    ``text`` and ``score``. Returns ``thread_id``, ``leaf_id`` (the branch's last
    message), ``rank``, ``score``, ``n_turns``, ``formatted`` and ``loss_spans``,
    positions in ``formatted`` counted in characters from 0, ends exclusive. A
    conversation is one row, so it has to fit into memory; nothing else does.
    """
    rows = prepared(messages).where("message_id is not null")
    order = Window.partitionBy("thread_id", "message_id").orderBy("parent_id", "turn", "score")
    unique = rows.withColumn("copy", F.row_number().over(order)).where("copy = 1").drop("copy")
    return format_prepared(spark, stored(spark, unique, "messages"), best)


def format_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``), in which
    each turn answers the one before it, formatted like ``format_branches``.

    Turns are ordered by ``turn``, then role and text, NULLs first; each repeated
    row is a turn of its own. Returns ``conv_id``, ``n_turns``, ``formatted`` and
    ``loss_spans``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = (turns.select("conv_id", "turn", "role", "text").withColumn("message_id", F.row_number().over(order))
                .select(F.col("conv_id").alias("thread_id"), "message_id", "role", "text", F.lit(0).alias("score"),
                        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id")))
    found = format_prepared(spark, stored(spark, prepared(numbered), "messages"), best=1)
    return found.select(F.col("thread_id").alias("conv_id"), "n_turns", "formatted", "loss_spans")
