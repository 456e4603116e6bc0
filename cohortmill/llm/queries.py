"""Queries that run each corpus operator on a folder of tables with its production settings.

Queries that write files take an ``output_dir``. Without one they use a new folder under the
session's checkpoint directory, which is removed when the application ends.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import language, mixing, warc
from cohortmill.llm.chats import render_maximal_conversations
from cohortmill.llm.decontamination import flag_contamination
from cohortmill.llm.embeddings import flag_near_duplicate_vectors
from cohortmill.llm.katz import score_texts, train_katz
from cohortmill.llm.simhash import find_near_duplicates
from cohortmill.llm.token_files import read_token_files, write_token_files
from cohortmill.llm.toxicity import fit_tagger, tag_toxicity
from cohortmill.sources.parquet import load_table, load_tables
from cohortmill.sources.workspace import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def katz_scores(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents."""
    documents = load_table(spark, tables_dir, "documents")
    model = train_katz(
        documents.where(~_is_held_out(10)), output_dir or create_scratch_folder(spark)
    )
    return score_texts(documents, model).select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words that the standard mix samples from each document."""
    return mixing.count_sampled_words(
        standard_mix(load_table(spark, tables_dir, "documents"))
    )


def huffman_tokens(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back and return per-document metadata."""
    return token_receipts(load_table(spark, tables_dir, "documents"), output_dir)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark passage."""
    return flag_contamination(*load_tables(spark, tables_dir, "documents", "benchmark"))


def maximal_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one."""
    return render_maximal_conversations(load_table(spark, tables_dir, "conversations"))


def toxic_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and tag every document with a toxicity tagger trained on 80% of the labels."""
    documents, labels = load_tables(spark, tables_dir, "documents", "labels")
    tagger = fit_tagger(
        documents, labels.where(~_is_held_out(5)).select("doc_id", "toxic")
    )
    return tag_toxicity(documents, tagger).select(
        "doc_id", _is_held_out(5).alias("held_out"), "score", "predicted", "spans"
    )


def identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of every document and every page.

    Each row has either a ``doc_id`` or a ``page_id``. The text models are trained on the documents.
    """
    pages, documents = load_tables(spark, tables_dir, "pages", "documents")
    model = language.fit_text_model(documents)
    doc_langs = language.identify_languages(
        language.document_evidence(documents), model, "doc_id"
    )
    page_langs = language.identify_languages(
        language.page_evidence(pages), model, "page_id"
    )
    combined = doc_langs.unionByName(page_langs, allowMissingColumns=True)
    return combined.select("doc_id", *page_langs.columns)


def warc_round_trip(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return the page index."""
    folder = output_dir or create_scratch_folder(spark)
    warc.write_warc(load_table(spark, tables_dir, "pages"), folder)
    return warc.build_page_index(warc.read_warc(spark, folder))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicates(load_table(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group."""
    return flag_near_duplicate_vectors(load_table(spark, tables_dir, "embeddings"))


def standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the word count using ``SOURCE_WEIGHTS``, at most two epochs per source."""
    weight_fn = mixing.round_robin_weights(*SOURCE_WEIGHTS)
    return mixing.mix_sources(documents, weight_fn, budget=1.5, max_epochs=2)


def token_receipts(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    folder = output_dir or create_scratch_folder(spark)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, folder, tokenizer_path, END_ID)
    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0
