"""Deduplicate chat logs and render them as training text. No Python runs on the executors.

A service that logs the full conversation on every request stores the early turns many times.
A rolling hash over each conversation's turns identifies all its prefixes. A conversation whose full
hash matches a prefix is a snapshot of a longer one, and an anti-join drops it before rendering.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    collect_list,
    concat,
    count,
    dense_rank,
    expr,
    isnull,
    lag,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from gatehouse.llm.corpus import read_table, materialize
from gatehouse.operators.ordered import RunningAggregate, count_before, with_running
from gatehouse.operators.skew import HotKeys

TURNS_PER_PART = 1024

_TURN_KEY = ["conversation", "place"]
_HASH_COLUMNS = ("low_hash", "high_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns count towards the loss."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    learnt_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape delimiters in ``text`` by inserting a space, to prevent turn injection."""
        for delimiter in filter(str.strip, (self.opening, self.closing)):
            text = regexp_replace(
                text, f"{re.escape(delimiter[0])}(?={re.escape(delimiter[1:])})", "$0 "
            )
        return text


def _with_turn_keys(chat_logs: DataFrame) -> DataFrame:
    """Add the turn key columns, wrapped in structs so that comparisons are null-safe."""
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    content_hash = unhex(sha2(concat(length(role), lit(":"), role, text), 256))
    sort_key = struct(
        isnull("turn").alias("is_last"), "turn", content_hash.alias("content")
    )
    return chat_logs.select(struct("conv_id"), sort_key, role, text).toDF(
        *_TURN_KEY, "role", "text"
    )


def _find_maximal_conversations(turn_positions: DataFrame) -> DataFrame:
    """Return conversations that no other extends, keeping the smallest id among duplicates.

    A prefix hash is the XOR of its turn hashes, each of which includes the turn's position. Unlike
    a chained hash, it can be computed over a long conversation by many tasks in parallel.
    """
    turn_hashes = {
        name: xxhash64(lit(name), "position", "place.content") for name in _HASH_COLUMNS
    }
    rolling_hashes = {
        name: RunningAggregate(bit_xor, col, if_none=0)
        for name, col in turn_hashes.items()
    }
    prefixes = (
        with_running(turn_positions, ["conversation"], ["position"], **rolling_hashes)
        .where("position > 0")
        .select(F.col("position").alias("n_turns"), *_HASH_COLUMNS)
        .distinct()
    )
    hash_aggs = (bit_xor(col).alias(name) for name, col in turn_hashes.items())
    full_hashes = turn_positions.groupBy("conversation").agg(
        count("*").alias("n_turns"), *hash_aggs
    )
    deduplicated = full_hashes.groupBy(prefixes.columns).agg(
        F.min("conversation").alias("conversation")
    )
    return deduplicated.join(prefixes, prefixes.columns, "left_anti").select(
        "conversation", "n_turns"
    )


def _select_regular_turns(
    turns: DataFrame, maximal_convs: DataFrame, turns_per_part: int
) -> DataFrame:
    """Select turns to render from conversations that fit in one task, shuffling the text once."""
    turn_window = Window.partitionBy("conversation").orderBy("place")
    return (
        turns.join(maximal_convs, "conversation", "left_semi")
        .withColumn("position", dense_rank().over(turn_window).cast("long") - 1)
        .withColumn(
            "is_repeat", lag("place").over(turn_window).eqNullSafe(F.col("place"))
        )
        .where("NOT is_repeat")
        .withColumn("part", expr(f"position div {turns_per_part}"))
    )


def _select_skewed_turns(
    turns: DataFrame,
    turn_positions: DataFrame,
    maximal_convs: DataFrame,
    turns_per_part: int,
) -> DataFrame:
    """Select turns to render from conversations of any size by joining to positions, then parts."""
    parts = expr(f"explode(sequence(0, (n_turns - 1) div {turns_per_part})) AS part")
    return (
        turn_positions.withColumn("part", expr(f"position div {turns_per_part}"))
        .join(turns.dropDuplicates(_TURN_KEY), _TURN_KEY)
        .join(maximal_convs.select("conversation", parts), ["conversation", "part"])
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role, text = (template.defused(F.col(name)) for name in ("role", "text"))
    body = concat(text, lit(template.closing))
    header = concat(lit(template.opening), role, lit(template.after_role))
    part_window = Window.partitionBy("conversation", "part").orderBy("position")
    end_offset = F.sum(length("text")).over(part_window) - len(template.after_turn)
    loss_span = struct((F.col("end") - F.col("body_chars")).alias("start"), "end")
    return (
        turns.withColumn("body", body)
        .withColumn("body_chars", length("body"))
        .withColumn("text", concat(header, "body", lit(template.after_turn)))
        .withColumn("end", end_offset)
        .withColumn("span", when(F.col("role") == template.learnt_role, loss_span))
        .groupBy("conversation", "part")
        .agg(
            sort_array(collect_list(struct("position", "text"))).alias("turns"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
        .select(
            "conversation.conv_id",
            "part",
            size("turns").alias("n_turns"),
            array_join("turns.text", "").alias("text"),
            "loss_spans",
        )
    )


def format_chats(
    chat_logs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``: the character ranges of
    the ``learnt_role`` messages, including their closing delimiters. Conversations are split into
    parts of at most ``turns_per_part`` turns, so none has to fit in one task.

    Turn numbers are only used for ordering. Nulls sort last, and ties are broken by content hash.
    A null role becomes ``unknown``, null text becomes empty, and null ids form one conversation.
    Duplicate rows are dropped. Other columns are ignored, and empty input returns no rows.
    """
    turns = _with_turn_keys(chat_logs)
    turn_keys = materialize(turns.select(_TURN_KEY).distinct())
    turn_positions = materialize(
        with_running(turn_keys, ["conversation"], ["place"], position=count_before())
    )
    maximal_convs = materialize(_find_maximal_conversations(turn_positions))
    is_hot = HotKeys.find(turns, "conversation").is_hot()
    regular_turns = _select_regular_turns(
        turns.where(~is_hot), maximal_convs, turns_per_part
    )
    skewed_turns = _select_skewed_turns(
        turns.where(is_hot), turn_positions.where(is_hot), maximal_convs, turns_per_part
    )
    return _render_turns(regular_turns, template).union(
        _render_turns(skewed_turns, template)
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop snapshots of longer conversations and render the rest as ChatML with loss spans."""
    return format_chats(read_table(spark, data_dir, "conversations"))
