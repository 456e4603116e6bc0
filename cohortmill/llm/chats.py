"""Deduplicate chat log snapshots by prefix and render them as training text.

A service that logs the full history with every request stores a conversation once per turn. Only
maximal conversations, those that are not a prefix of a longer one, are rendered.

A conversation consists of the distinct rows of a ``conv_id``, ordered by ``turn`` with nulls last
and ties broken by a content digest. Turn numbers are used only for ordering. A null role defaults
to ``unknown`` and a null text to the empty string. Rows with a null ``conv_id`` are ignored.

This module uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.tasks import passing_work
from cohortmill.operators.joins import summary_join
from cohortmill.operators.ordered import (
    WindowMeasure,
    group_sum,
    running_sum,
    add_window_measures,
)
from cohortmill.sources.parquet import write_parquet
from cohortmill.sources.workspace import create_scratch_folder

UNKNOWN_ROLE = "unknown"

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "digest"]
_PREFIX_KEY_COLUMNS = ["position", "hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the role whose turns the model is trained on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def render_maximal_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render the ``text`` of each conversation that is not a prefix of a longer one.

    Among duplicates, the smallest ``conv_id`` is kept. ``learned_spans`` holds the zero-based
    ``begin`` and ``end`` character offsets of the learned role's texts, including their closing
    delimiters. To bound row size, a conversation longer than ``turns_per_part`` turns is split
    across rows without truncation, each with a zero-based ``part`` number and its own ``n_turns``.
    """
    spark = conversations.sparkSession
    turns = _normalize_turns(conversations)
    scratch_dir = create_scratch_folder(spark)
    with passing_work(spark):
        prefixes = write_parquet(_prefix_hashes(turns), scratch_dir)

    all_ids = prefixes.where("is_last").select("conv_id")
    superseded_ids = all_ids.join(
        _maximal_conversation_ids(prefixes), "conv_id", "left_anti"
    )
    deduplicated_turns = summary_join(turns, superseded_ids, ["conv_id"], "left_anti")
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    later_parts = prefixes.select("conv_id", *_TURN_SORT_COLUMNS, part).where(
        "part > 0"
    )
    return (
        summary_join(
            deduplicated_turns, later_parts, ["conv_id", *_TURN_SORT_COLUMNS], "left"
        )
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(
            F.array_sort(
                F.collect_set(F.struct(*_TURN_SORT_COLUMNS, "role", "text"))
            ).alias("turns")
        )
        .select("conv_id", "part", *_render_turns(F.col("turns"), template))
    )


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    return conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position`` and a 128-bit hash of the prefix ending at that turn.

    The prefix hash is a running XOR of the hashes of each turn and its position. Unlike a hash
    chain, partial results can be merged, so a very long conversation can be split across tasks.
    """

    def running_xor_hash(seed: int) -> WindowMeasure:
        return WindowMeasure(
            F.xxhash64(F.lit(seed), "position", "digest"),
            F.bit_xor,
            lambda value, _: F.bit_xor(value),
            lambda carry, local: F.coalesce(carry.bitwiseXOR(local), local),
        )

    numbered_turns = add_window_measures(
        turns.select("conv_id", *_TURN_SORT_COLUMNS).distinct(),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        position=running_sum(F.lit(1)),
        length=group_sum(F.lit(1)),
    )
    hash_measures = {"hash_a": running_xor_hash(0), "hash_b": running_xor_hash(1)}
    hashed = add_window_measures(
        numbered_turns, ["conv_id"], ["position"], **hash_measures
    )
    is_last = F.col("position") == F.col("length")
    return hashed.select(
        "conv_id", *_TURN_SORT_COLUMNS, *_PREFIX_KEY_COLUMNS, is_last.alias("is_last")
    )


def _maximal_conversation_ids(prefixes: DataFrame) -> DataFrame:
    """Return one ``conv_id`` per distinct conversation that is not a proper prefix of another.

    Both sides are deduplicated by hash first, so a common opening turn is joined only once.
    """
    full_hashes = (
        prefixes.where("is_last")
        .groupBy(*_PREFIX_KEY_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = (
        prefixes.where("NOT is_last").select(*_PREFIX_KEY_COLUMNS).distinct()
    )
    return full_hashes.join(proper_prefixes, _PREFIX_KEY_COLUMNS, "left_anti").select(
        "conv_id"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn.role, F.lit(template.after_role)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn.text, F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        begin = acc.end + F.length(render_header(turn))
        end = (begin + F.length(render_body(turn))).alias("end")
        extended_spans = F.array_append(acc.spans, F.struct(begin.alias("begin"), end))
        spans = F.when(turn.role == template.learned_role, extended_spans).otherwise(
            acc.spans
        )
        return F.struct(end, spans.alias("spans"))

    initial_state = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<begin:int,end:int>>").alias("spans"),
    )
    rendered_turns = F.transform(
        turns, lambda turn: F.concat(render_header(turn), render_body(turn))
    )
    return [
        F.size(turns).cast("long").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("text"),
        F.aggregate(turns, initial_state, accumulate_spans).spans.alias(
            "learned_spans"
        ),
    ]
