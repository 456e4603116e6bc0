"""Result deduplication, participant profiles and sitting validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.logic import any_of, is_true, sum_of
from cohortmill.functions.numbers import finite
from cohortmill.operators.ranking import last_per_key
from cohortmill.scores.catalogue import Catalogue
from cohortmill.sources import storage
from cohortmill.sources.parquet import write_parquet


def get_latest_results(results: DataFrame) -> DataFrame:
    """Deduplicate by ``result_id``, keeping the last received row and the row count per ID.

    Ties are broken by the higher score, then by the greater value in the first column that differs.
    """
    results_with_id = results.where(F.col("result_id").isNotNull())
    n_copies = F.count("*").alias("n_copies")
    return last_per_key(
        results_with_id, ["result_id"], ["received_at", "raw_score"], n_copies
    )


def write_latest_results(results: DataFrame, output_dir: str) -> DataFrame:
    """Write :func:`get_latest_results` to ``latest`` and null-ID rows to ``unidentified``."""
    write_parquet(
        results.where(F.col("result_id").isNull()),
        storage.join(output_dir, "unidentified"),
    )
    return write_parquet(
        get_latest_results(results), storage.join(output_dir, "latest")
    )


def build_participant_profiles(results: DataFrame) -> DataFrame:
    """Summarize each participant's activity and latest demographics, flagging conflicting values.

    Each attribute takes its latest non-null value. A change in age does not count as a conflict.
    """
    demographics = {
        "age": finite(F.col("age")),
        "gender": F.col("gender"),
        "education_level": finite(F.col("education_level")),
        "country": F.col("country"),
    }
    has_conflict = any_of(
        F.min(c) != F.max(c) for name, c in demographics.items() if name != "age"
    )
    by_participant = results.where(F.col("user_id").isNotNull()).groupBy("user_id")
    # Combining the distinct count with the aggregation below would make Spark sort three times.
    counts = by_participant.agg(
        F.count("*").alias("n_rows"), F.count_distinct("sitting_id").alias("n_sittings")
    )
    profiles = by_participant.agg(
        F.min("taken_at").alias("first_taken_at"),
        F.max("taken_at").alias("last_taken_at"),
        *(
            _latest_non_null(column).alias(name)
            for name, column in demographics.items()
        ),
        is_true(has_conflict).alias("has_conflict"),
    )
    return counts.join(profiles, "user_id")


def validate_sittings(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Count unknown subtests, invalid scores and missing core subtests for each sitting."""
    is_known_subtest = is_true(catalogue.is_listed())
    n_missing_core = sum_of(
        (F.count_if(s.is_valid()) == 0).cast("int") for s in catalogue.core
    )
    violations = {
        "n_unknown_subtest": F.count_if(~is_known_subtest),
        "n_bad_score": F.count_if(is_known_subtest & ~is_true(catalogue.is_valid())),
        "n_missing_core": n_missing_core.cast("long"),
    }
    return (
        results.where(F.col("sitting_id").isNotNull())
        .groupBy("sitting_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(count.alias(name) for name, count in violations.items()),
        )
        .withColumn("usable", sum_of(map(F.col, violations)) == 0)
    )


def _latest_non_null(column: Column) -> Column:
    """Aggregate to the latest non-null value by ``taken_at``, taking the greatest on ties."""
    timestamped_value = F.when(
        column.isNotNull(), F.struct("taken_at", column.alias("answer"))
    )
    return F.max(timestamped_value)["answer"]
