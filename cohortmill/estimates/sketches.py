"""Approximate aggregations based on fixed-size sketches and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.rules import Cohorts, assign_cohorts, count_by_cohort
from cohortmill.functions.numbers import is_finite
from cohortmill.functions.times import month_of
from cohortmill.operators.bounded import collect_bounded, create_local_table

# 2**14 four-bit registers: 8 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Grain names, indexed by Spark's grouping ID for (country, taken_month).
_GRAINS = ["country_month", "country", "month", "all"]


def participant_sketches(results: DataFrame) -> DataFrame:
    """Compute the result count and a HyperLogLog sketch of participants per country and month."""
    return (
        results.where(F.col("user_id").isNotNull())
        .groupBy("country", month_of(F.col("taken_at")).alias("taken_month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_participant_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct participants by country, by month, by both and overall from the sketches.

    Sketches from separate loads can be appended to one table, as merging does not double-count.
    """
    return (
        sketches.cube("country", "taken_month")
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("participants"),
        )
        .select("grain", "country", "taken_month", "n_rows", "participants")
    )


def estimate_score_percentiles(results: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of each subtest's finite scores, without interpolation."""
    quantiles = [pct / 100 for pct in range(1, 100)]
    return (
        results.where(is_finite(F.col("raw_score")))
        .groupBy("subtest_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("raw_score", quantiles, PERCENTILE_ACCURACY).alias(
                "scores"
            ),
        )
        .select(
            "subtest_id", "n_rows", F.posexplode("scores").alias("position", "score")
        )
        .select("subtest_id", (F.col("position") + 1).alias("pct"), "n_rows", "score")
    )


def find_shared_logins(results: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find logins that account for at least ``1 / inverse_support`` of results with a ``user_id``.

    The first pass finds heavy-hitter candidates using a few hundred counters per task (Misra and
    Gries, 1982), with no false negatives regardless of row order. The second pass counts only those
    candidates. Memory use and shuffle size do not grow with the number of participants.
    """
    login = F.col("user_id")
    logins = results.select("user_id").where(login.isNotNull())
    candidates = logins.freqItems(
        ["user_id"], support=1 / (2 * inverse_support)
    ).first()[0]
    candidate_counts = logins.groupBy(F.when(login.isin(candidates), login)).count()
    counts = dict(
        collect_bounded(candidate_counts, len(candidates) + 1, "candidate logins")
    )
    total_rows = sum(counts.values())
    shared_logins = [
        (user_id, row_count, total_rows)
        for user_id, row_count in counts.items()
        if user_id is not None and row_count * inverse_support >= total_rows
    ]
    return create_local_table(
        results.sparkSession,
        shared_logins,
        "user_id long, est_rows long, total_rows long",
    )


def estimate_cohort_sizes(
    results: DataFrame, cohorts: Cohorts, inverse_fraction: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each cohort's size and standard error from one Bernoulli sample of the results."""
    members = assign_cohorts(results.sample(1 / inverse_fraction, seed=seed), cohorts)
    counts = count_by_cohort(members, cohorts).items()
    sample_counts = create_local_table(
        results.sparkSession, counts, "cohort_name string, sample_rows bigint"
    )
    estimate = F.col("sample_rows") * inverse_fraction
    return sample_counts.withColumns(
        {"est_rows": estimate, "std_error": F.sqrt(estimate * (inverse_fraction - 1))}
    )
