"""Tests for the generic operators: parity with native Spark and query plan checks."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortmill.cohorts import queries
from cohortmill.functions import draws
from cohortmill.operators import distribution, ordered
from cohortmill.operators.bounded import (
    RowLimitExceededError,
    collect_bounded,
    create_local_table,
)
from cohortmill.operators.columns import cast_key, rename_columns
from cohortmill.operators.filters import (
    GreaterThan,
    Equals,
    filter_rows,
    matches_criteria,
)
from cohortmill.operators.inspection import content_digest, preview
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.membership import explode_rules, mark_rules
from cohortmill.operators.ranking import top_n_per_group
from cohortmill.operators.sampling import stratified_sample
from cohortmill.operators.sizing import measure_table, materialise
from cohortmill.session import BROADCAST_BYTES_KEY, temporary_settings
from cohortmill.sources.parquet import load_table
from tests.building import INF, NAN
from tests.comparing import assert_same_rows


@pytest.fixture
def largest_task_share(spark):
    def compute_share(df):
        with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            partition_counts = Counter(
                row[-1] for row in df.select("*", F.spark_partition_id()).collect()
            )
        return max(partition_counts.values()) / partition_counts.total()

    return compute_share


def test_nan_passes_threshold_filter_despite_parquet_statistics(spark, tmp_path):
    pq.write_table(pa.table({"age": [20.0, NAN]}), tmp_path / "ages.parquet")
    assert (
        filter_rows(spark.read.parquet(str(tmp_path)), [GreaterThan("age", 30)]).count()
        == 1
    )


def test_cast_key_truncates_toward_zero_within_int_range(spark):
    cases = {7.9: 7, -0.5: 0, 2**31 - 0.5: 2**31 - 1, -(2**31) - 0.5: -(2**31)}
    cases |= dict.fromkeys([2.0**31, -(2.0**31) - 1, NAN, INF, None])
    levels_df = create_local_table(
        spark, [(level, level) for level in cases], "level double, key double"
    )
    assert_same_rows(cast_key(levels_df, "key"), cases.items(), tolerance=0)


def test_rename_columns_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="label"):
        rename_columns(spark.range(1), {"label": "name"})


def test_ordered_preview_is_deterministic(spark):
    assert_same_rows(
        preview(spark.range(50, 0, -1), ["id"], 2, order_by=["id"]), [(1,), (2,)]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(RowLimitExceededError):
        collect_bounded(spark.range(4), 3, "numbers")


def test_cohort_plan_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(queries.select_columns(spark, small_tables))
    assert "EqualTo(gender,f)" in plan and "EqualTo(country,US)" in plan
    assert "BroadcastHashJoin" in plan
    assert not any(token in plan for token in ("hashpartitioning", "remark", "Python"))


def test_batched_rule_evaluation_matches_per_rule_evaluation(spark, awkward_tables):
    rng = random.Random(3)
    criteria = [Equals("gender", value) for value in ("f", "m", "")] + [
        Equals("country", "US")
    ]
    criteria += [GreaterThan("age", bound) for bound in (-1, 30, 30.5, 64)] + [
        Equals("age", "31.0")
    ]
    rules = [rng.sample(criteria, rng.randrange(4)) for _ in range(70)]
    results_df = load_table(spark, awkward_tables, "battery").select(
        "age", "gender", "country"
    )

    rule_matches = F.posexplode(
        F.array(*(matches_criteria(results_df, rule) for rule in rules))
    )
    expected_df = results_df.select("*", rule_matches.alias("rule_no", "is_met")).where(
        "is_met"
    )
    actual_df = explode_rules(mark_rules(results_df, rules), len(rules))
    assert_same_rows(actual_df.drop("rules_met"), expected_df.drop("is_met"))


def test_rule_lookup_tables_are_constant_folded(spark, plan_of):
    rules = [[GreaterThan("id", bound)] for bound in range(5)]
    plan = plan_of(explode_rules(mark_rules(spark.range(9), rules), len(rules)))
    assert not any(token in plan for token in ("from_json", "Join", "Exchange"))


def test_digest_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def digest(*rows):
        return content_digest(create_local_table(spark, rows, "a int, b int"))

    assert (
        digest((1, 2), (3, None))
        == digest((3, None), (1, 2))
        != digest((1, 2), (None, 3))
    )
    assert digest((1, 1), (1, 1), (2, 2)) != digest((3, 3), (3, 3), (2, 2))


def test_size_estimate_includes_nested_values(spark):
    nested_df = spark.range(10).selectExpr(
        "map(1, array(struct(repeat('x', 1000)))) AS deep"
    )
    assert (
        10_000 < measure_table(nested_df).bytes == materialise(nested_df).bytes < 11_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_native_join(spark, as_if_large, how, nulls_match):
    df = create_local_table(
        spark, enumerate([1] * 40 + [None] * 20 + [2, 3]), "id int, key int"
    )
    labels = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (2**40, "e")]
    lookup_df = create_local_table(spark, labels, "key bigint, label string")
    condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how, nulls_match=nulls_match)
    assert_same_rows(
        joined_df.drop("key"), df.join(lookup_df, condition, how).drop("key")
    )


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, plan_of):
    def get_join_plan(label_length):
        lookup_df = spark.range(3).withColumn(
            "label", F.repeat(F.lit("x"), label_length)
        )
        return plan_of(lookup_join(spark.range(100), lookup_df, ["id"]))

    with temporary_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


def test_skewed_join_key_is_spread_across_tasks(spark, as_if_large, largest_task_share):
    df = spark.range(8000, numPartitions=8).select(
        F.greatest("id", F.lit(7000)).alias("id")
    )
    assert largest_task_share(lookup_join(df, spark.range(8000), ["id"])) < 0.5


def test_skewed_window_partition_is_spread_across_tasks(
    spark, as_if_large, largest_task_share
):
    df = spark.range(8000).withColumn("login", F.greatest(F.col("id"), F.lit(7000)))
    with temporary_settings(spark, {BROADCAST_BYTES_KEY: "1000000"}):
        numbered_df = ordered.add_window_measures(
            df, ["login"], ["id"], n=ordered.running_sum(F.lit(1))
        )
    assert largest_task_share(numbered_df) < 0.4


def test_blockwise_window_measures_match_native_window(spark, as_if_large):
    rng = random.Random(1)

    def make_row(i):
        team = rng.choice([0, None, i])
        stage = rng.choice([None, -0.5, NAN])
        return team, stage, i, rng.choice([None] * 20 + [i, -i])

    rows = map(make_row, range(900))
    df = create_local_table(spark, rows, "team int, stage double, id int, x int")
    x = F.col("x")
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy("stage", "id")
    actual_df = ordered.add_window_measures(
        df,
        ["team"],
        ["stage", "id"],
        so_far=ordered.running_sum(x),
        best=ordered.running_max(x),
        total=ordered.group_sum(x),
        first=ordered.first_value(x),
        before=ordered.previous_value(x),
        after=ordered.next_value(x),
    )
    expected_df = df.select(
        "*",
        F.sum(x).over(ordered_window),
        F.max(x).over(ordered_window),
        F.sum(x).over(team_window),
        F.first(x, True).over(ordered_window),
        F.last(x, True).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first(x, True).over(ordered_window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(actual_df, expected_df)


def test_quantiles_and_stddev_are_accurate_with_large_offset(spark, as_if_large):
    values = 1e9 + np.random.default_rng(2).integers(0, 400, 1001) / 8
    df = create_local_table(
        spark, [(0, value) for value in [*values, None]], "team int, x double"
    )
    probabilities = [0, 0.013, 0.5, 0.9995, 1]
    histogram_df = distribution.build_histogram(df, ["team"], F.col("x"))
    summary_df = distribution.add_cumulative_counts(histogram_df, ["team"]).agg(
        distribution.sample_deviation(), *map(distribution.quantile, probabilities)
    )
    expected = [values.std(ddof=1), *np.quantile(values, probabilities)]
    assert list(summary_df.first()) == pytest.approx(expected, abs=1e-6, rel=0)


def test_top_n_per_group_limits_rows_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("team", F.col("id") > 5)
    assert "Partial" in plan_of(top_n_per_group(df, ["team"], ["id"], 10, "place"))


def test_stratified_sample_depends_on_seed_not_row_order(spark):
    stratum_sizes = [(1, 40), (2, 3), (None, 12)]
    input_rows = [
        (stratum, i % 7) for stratum, size in stratum_sizes for i in range(size)
    ]

    def sample(rows, seed):
        df = create_local_table(spark, rows, "stratum int, x int")
        return set(stratified_sample(df, ["stratum"], 10, seed).collect())

    sampled_rows = sample(input_rows, seed=1)
    assert (
        sampled_rows == sample(input_rows[::-1], seed=1) != sample(input_rows, seed=2)
    )
    assert {row[:3] for row in sampled_rows} == {
        (stratum, draw_no + 1, size)
        for stratum, size in stratum_sizes
        for draw_no in range(min(size, 10))
    }
    assert Counter((row.stratum, row.x) for row in sampled_rows) <= Counter(input_rows)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    skewed_values = F.explode(F.lit([0] * 30 + list(range(1, 11))))
    df = spark.range(1000).withColumn("x", skewed_values)
    sampled_df = stratified_sample(df, ["id"], 4, seed=0)
    assert sampled_df.where("x = 0").count() / 4000 == pytest.approx(0.75, abs=0.03)


def test_random_draws_have_expected_mean_and_variance(spark):
    key = (0, F.col("id"))
    cases = [
        (draws.uniform(*key), 1 / 2, 1 / 12),
        (draws.exponential(*key), 1, 1),
        (draws.normal(*key), 0, 1),
        (draws.gamma_attempt(F.lit(1), *key), 1, 1),
        (draws.gamma_attempt(F.lit(30), *key), 30, 30),
    ]
    for draw, *expected in cases:
        actual = spark.range(100_000).agg(F.avg(draw), F.variance(draw)).first()
        assert list(actual) == pytest.approx(expected, rel=0.03, abs=0.01)
