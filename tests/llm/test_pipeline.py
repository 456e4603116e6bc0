"""Tests for the corpus pipeline and invariants shared by all corpus queries."""

import random
import re

import pytest

import corpus_pipeline
from cohortmill.llm import queries
from cohortmill.llm.token_files import read_token_files
from cohortmill.sources.parquet import load_table, write_parquet
from tests.comparing import assert_same_rows
from tests.llm.building import SYLLABLES, generate_text, read_table_rows, write_tables

NATIVE_QUERIES = [
    queries.source_mix,
    queries.benchmark_contamination,
    queries.maximal_chats,
]
EXPECTED_SCHEMAS = {
    queries.katz_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.huffman_tokens: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,n_items:bigint",
    queries.maximal_chats: "conv_id:bigint,part:bigint,n_turns:bigint,text:string",
    queries.toxic_spans: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.identified_languages: "doc_id:bigint,page_id:bigint,language:string,confidence:double",
    queries.warc_round_trip: "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.embedding_groups: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, query, tmp_path):
    actual_df = query(spark, write_tables(tmp_path))
    assert actual_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert actual_df.collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_plans_avoid_python_udfs_and_cross_joins(
    spark, query, small_tables, plan_of, written_plans
):
    plans = plan_of(query(spark, small_tables)) + "".join(written_plans)
    assert not re.findall("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plans)


def test_each_stage_filters_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    langs = list(SYLLABLES) * 10
    clean = [
        (i, generate_text(rng, 300, lang), lang, "abc"[i // 10])
        for i, lang in enumerate(langs)
    ]
    clean.append((30, generate_text(rng, 30_000, "fr"), None, None))
    question = generate_text(rng, 30)
    invalid = [
        (40, None, "en"),
        (41, "12 !!", "en"),
        (42, "совсем другой язык"),
        (None, "th"),
    ]
    duplicates = [
        (50, clean[0][1].upper(), "en"),
        (51, clean[-1][1] + " eau", "fr"),
        clean[1],
    ]
    contaminated = (60, f"{generate_text(rng, 99)} {question}", "en", "a")
    rows = [*clean, *invalid, *duplicates, contaminated]
    folder = write_tables(tmp_path, documents=rows, benchmark=[(1, question)])

    stage_dfs = [load_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_parquet(stage(spark, stage_dfs[-1], folder), str(tmp_path / name))
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, identified, deduplicated, decontaminated, mixed, tokens = (
        df.collect() for df in stage_dfs
    )

    def get_sorted_ids(records):
        return sorted(row[0] for row in records)

    assert get_sorted_ids(identified) == get_sorted_ids(
        [*clean, *duplicates, contaminated]
    )
    assert get_sorted_ids(deduplicated) == get_sorted_ids([*clean, contaminated])
    assert_same_rows([row[:4] for row in decontaminated], clean)
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        1.5 * 39_000, abs=2
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert get_sorted_ids(tokens) == get_sorted_ids(mixed)


def test_pipeline_writes_token_files_for_most_sample_documents(
    spark, small_tables, tmp_path
):
    manifest = (
        corpus_pipeline.run(spark, small_tables, str(tmp_path))
        .drop("ids_crc32")
        .collect()
    )
    assert_same_rows(read_token_files(spark, str(tmp_path)).drop("ids"), manifest)
    documents = read_table_rows(small_tables, "documents")
    assert 0.6 * len(documents) < len({row.doc_id for row in manifest}) < len(documents)
