"""Pipeline that converts raw documents to token files in five sequential stages.

Each stage takes a SparkSession, the documents DataFrame and the input tables directory. All stages
except the last preserve the input columns, including extra ones, and every stage returns an empty
DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmill.llm import language
from cohortmill.llm.decontamination import find_benchmark_overlaps
from cohortmill.llm.mixing import sampled_documents
from cohortmill.llm.queries import standard_mix, token_receipts
from cohortmill.llm.simhash import find_near_duplicates
from cohortmill.llm.tasks import passing_work
from cohortmill.operators.joins import summary_join
from cohortmill.sources.parquet import load_table, write_parquet
from cohortmill.sources.workspace import resolve_output_folder, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as those with no letters.

    The text models are fitted on the documents' own ``lang`` tags. The tag is also used as the
    declared language and the source as the host; either may be null. Rows that share an ID are all
    kept if any of them is accepted. Rows with a null ID are dropped.
    """
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    evidence = language.document_evidence(docs_with_id)
    predictions = language.identify_languages(
        evidence, language.fit_text_model(docs), "doc_id"
    )
    status_by_id = predictions.groupBy("doc_id").agg(
        F.bool_or("accepted").alias("accepted")
    )
    return _exclude_documents(docs_with_id, status_by_id.where("NOT accepted"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ID in each group.

    Only one row is kept even if that ID is duplicated. Null and empty texts form a single group.
    Rows with a null ID are dropped.
    """
    groups = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    canonical_ids = groups.select(F.col("component_id").alias("doc_id")).distinct()
    tiebreakers = [F.xxhash64("row.text"), F.to_json(F.col("row").dropFields("text"))]
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .withColumn(
            "copy_no",
            F.row_number().over(Window.partitionBy("doc_id").orderBy(*tiebreakers)),
        )
        .where("copy_no = 1")
        .join(canonical_ids, "doc_id")
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for IDs with any text that overlaps the benchmark. Null texts never match."""
    return _exclude_documents(
        docs, find_benchmark_overlaps(docs, load_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per epoch that samples it, truncated to the sampled words.

    Documents with no words or a null ID are never sampled, and duplicate rows count once.
    """
    sampled_docs = sampled_documents(standard_mix(docs), docs)
    return sampled_docs.withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows to token files, then read back and return each row's location and checksum.

    The files persist in ``output_dir``, or in a new ``tokens-*`` folder in the checkpoint directory.
    """
    return token_receipts(docs, resolve_output_folder(spark, "tokens", output_dir))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each intermediate result."""
    docs = load_table(spark, sf_dir, "documents")
    *transform_stages, (_, output_stage) = STAGES
    for _, stage in transform_stages:
        scratch_dir = create_scratch_folder(spark)
        with passing_work(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), scratch_dir)
    return output_stage(spark, docs, sf_dir, output_dir)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    excluded_ids = excluded_docs.select("doc_id").distinct()
    return summary_join(
        rows, excluded_ids, ["doc_id"], "left_anti", nulls_match=True
    ).select("row.*")


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a folder's documents into token files.")
    parser.add_argument(
        "tables_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token files")
    arguments = parser.parse_args()
    receipts = run(
        SparkSession.builder.getOrCreate(), arguments.tables_dir, arguments.output_dir
    )
    receipts.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
