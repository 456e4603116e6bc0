"""Tests for chat log deduplication and rendering. All chat turns are synthetic."""

import random

import pytest

from cohortmill.llm import queries
from cohortmill.llm.chats import ChatTemplate, render_maximal_conversations
from cohortmill.sql_definitions import load_sql_definition
from tests.comparing import assert_same_rows
from tests.llm.building import run_duckdb_query, read_table_rows, table

SIMPLE_TEMPLATE = ChatTemplate(
    before_role="", after_role=":", after_text=";", learned_role="bot"
)


def make_chat_rows(conv_id, *texts):
    return [
        (conv_id, turn, ("me", "bot")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def assert_matches_definition(actual, rows):
    expected = run_duckdb_query(
        load_sql_definition("rendered_conversations"), "conversations", rows
    )
    assert_same_rows([row.asDict(True).values() for row in actual.collect()], expected)


def test_query_matches_sql_definition(spark, medium_tables):
    rows = read_table_rows(medium_tables, "conversations")
    assert_matches_definition(queries.maximal_chats(spark, medium_tables), rows)


def test_matches_sql_with_prefixes_nulls_ties_and_duplicates(spark, as_if_large):
    rng = random.Random(0)
    roles = ["user"] * 6 + ["assistant"] * 3 + [None]
    texts = ["hi"] * 9 + ["", None, "🙂\n"]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 8 + [0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [*range(200), None]
        for turn in range(rng.randint(1, 6))
    ]
    rows += rng.choices(rows, k=50) + [(300, 0, "user", "long " * 100_000)]
    rows += [
        (n_turns, turn, "assistant", "on")
        for n_turns in (1200, 2100)
        for turn in range(n_turns)
    ]
    actual = render_maximal_conversations(table(spark, "conversations", rows))
    assert_matches_definition(actual, rows)


def test_keeps_only_last_snapshot_per_branch(spark):
    rows = (
        make_chat_rows(1, "a")
        + make_chat_rows(2, "a", "b")
        + make_chat_rows(3, "a", "b", "c")
        + make_chat_rows(4, "a", "x")
    )
    rows += [
        (5, 10 * turn + 7, role, text)
        for _, turn, role, text in make_chat_rows(5, "a", "x")
    ]
    rows += make_chat_rows(6, "b", "a") + make_chat_rows(7, "ab")
    actual = render_maximal_conversations(
        table(spark, "conversations", rows), SIMPLE_TEMPLATE
    )
    expected = {3: "me:a;bot:b;me:c;", 4: "me:a;bot:x;", 6: "me:b;bot:a;", 7: "me:ab;"}
    assert_same_rows(actual.select("conv_id", "text"), expected.items())


@pytest.mark.parametrize("part_turns", [3, 100])
def test_parts_reconstruct_conversation_and_spans_cover_responses(spark, part_turns):
    turns = table(
        spark,
        "conversations",
        make_chat_rows(1, "🙂", "one", "?", "", "!", "three", "."),
    )
    parts = (
        render_maximal_conversations(turns, SIMPLE_TEMPLATE, part_turns)
        .orderBy("part")
        .collect()
    )
    assert (
        "".join(part.text for part in parts)
        == "me:🙂;bot:one;me:?;bot:;me:!;bot:three;me:.;"
    )
    span_texts = [
        part.text[span.begin : span.end]
        for part in parts
        for span in part.learned_spans
    ]
    assert span_texts == ["one;", ";", "three;"]
