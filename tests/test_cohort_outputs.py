"""Tests for the output files and metrics produced by the cohort jobs."""

import hmac
from datetime import timedelta

import pytest

from cohortmill.cohorts import queries
from cohortmill.cohorts.controls import match_controls
from cohortmill.cohorts.design import count_spelling_exclusions
from cohortmill.cohorts.release import write_release
from cohortmill.cohorts.retention import return_survival
from cohortmill.cohorts.rules import cohorts_from_rules, extract_cohorts
from cohortmill.quality.records import write_latest_results
from cohortmill.session import temporary_settings
from cohortmill.sources.csv import CsvSource, read_csv
from cohortmill.sql_definitions import load_sql_definition
from tests.building import NOON, Result, results, table
from tests.comparing import assert_matches_sql, assert_same_rows, open_tables

# Dummy value for tests only; not a real credential.
SECRET = b"not a real secret, only a test"


def test_extract_cohorts_partitions_by_cohort_and_counts_every_rule(
    spark, tmp_path, degrees
):
    results_df = results(spark, [Result(), Result(), Result(gender="m")])
    output_dir = tmp_path / "out"

    def extract(**genders):
        rules = [
            (name, gender, None, None, None, None) for name, gender in genders.items()
        ]
        cohorts = cohorts_from_rules(table(spark, "cohort_rules", rules))
        return extract_cohorts(results_df, cohorts, degrees, str(output_dir))

    extract(earlier="f")
    counts = extract(men="m", anyone=None, nobody="x").row_counts
    assert counts == {"anyone": 3, "men": 1, "nobody": 0}
    assert {path.name for path in output_dir.glob("*=*")} == {
        "cohort_name=anyone",
        "cohort_name=men",
    }


def test_spelling_exclusions_count_only_variants_of_the_same_value(spark):
    rows = [Result(), Result(gender="F"), Result(2, gender="F"), Result(3, 20.0, "F")]
    rows += [
        Result(None, gender="Female\t", country="\u3000ＵＳ"),
        Result(4, gender="x"),
    ]
    expected = [("F", "US", 2, 2, 1), ("Female\t", "\u3000ＵＳ", 1, 0, 0)]
    assert_same_rows(count_spelling_exclusions(results(spark, rows)), expected)


def test_return_survival_censors_recent_participants(spark):
    days_by_participant = {1: [0, 2, 9], 2: [0, 6], 3: [0], 4: [5]}
    rows = [
        Result(
            user_id, sitting_id=10 * user_id + day, taken_at=NOON + timedelta(days=day)
        )
        for user_id, days in days_by_participant.items()
        for day in days
    ]
    assert_same_rows(
        return_survival(results(spark, rows)).select(
            "days", "at_risk", "returned", "still_away"
        ),
        [(2, 4, 1, 0.75), (4, 3, 0, 0.75), (6, 2, 1, 0.375), (9, 1, 0, 0.375)],
    )


def test_controls_are_matched_by_age_then_time_then_id(spark):
    def make_male_result(user_id, age, offset_hours, level):
        return Result(
            user_id, age, "m", level, taken_at=NOON + timedelta(hours=offset_hours)
        )

    cases = [
        Result(user_id=int(level), education_level=level)
        for level in (7.0, 8.0, 9.0, 10.0)
    ]
    by_age = [
        make_male_result(21, 47.0, 0, 7.0),
        make_male_result(22, 44.0, 99, 7.0),
        make_male_result(8, 45.0, 0, 7.0),
    ]
    by_time = [make_male_result(31, 44.0, -2, 8.0), make_male_result(32, 46.0, 1, 8.0)]
    by_id = [
        make_male_result(43, 44.0, -1, 9.0),
        make_male_result(41, 46.0, 1, 9.0),
        make_male_result(42, 46.0, 1, 9.0),
    ]
    matched_df = match_controls(results(spark, cases + by_age + by_time + by_id))
    expected = [(7, 22), (8, 32), (9, 41), (10, None)]
    assert_same_rows(matched_df.select("case_id", "control_id"), expected)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_release_suppresses_only_small_groups(spark, request, tables, as_if_large):
    tables_dir = request.getfixturevalue(tables)
    traits_df = queries.deidentified_release(spark, tables_dir).drop("pseudonym")
    assert_matches_sql(
        traits_df, open_tables(tables_dir), load_sql_definition("released_traits")
    )


@pytest.mark.parametrize(
    "secret", [SECRET, SECRET * 3], ids=["short", "longer than a block"]
)
def test_release_writes_csv_with_hmac_pseudonyms_and_reports_counts(
    spark, tmp_path, capsys, secret
):
    rows = [Result(user_id=user_id) for user_id in (0, 1, 2, 3, 4, 4, None)]
    rows += [Result(user_id=user_id, country="CA") for user_id in (5, 6, 7, 8, 8)]
    output_dir = str(tmp_path / "release")
    release = write_release(results(spark, rows), secret, output_dir)

    released_ids = (0, 1, 2, 3, 4, 4)
    expected = [
        (hmac.new(secret, b"%d" % user_id, "sha256").hexdigest(),)
        for user_id in released_ids
    ]
    assert_same_rows(release.rows.select("pseudonym"), expected)
    assert release.released_rows == 6
    assert (release.withheld_in_small_groups, release.withheld_without_participant) == (
        5,
        1,
    )
    assert_same_rows(
        read_csv(spark, CsvSource(output_dir, release.rows.schema)), release.rows
    )
    release.rows.explain(extended=True)
    assert (
        bytes(byte ^ 0x36 for byte in secret[:8]).hex()
        not in capsys.readouterr().out.lower()
    )


def test_release_rejects_short_secret(spark, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        write_release(results(spark, [Result()]), b"short", str(tmp_path / "release"))


def test_releases_are_linkable_only_with_configured_secret(spark, awkward_tables):
    def collect_pseudonyms():
        release_df = queries.deidentified_release(spark, awkward_tables)
        return {row.pseudonym for row in release_df.collect()}

    assert collect_pseudonyms().isdisjoint(collect_pseudonyms())
    with temporary_settings(spark, {queries.PSEUDONYM_SECRET: SECRET.decode()}):
        assert collect_pseudonyms() == collect_pseudonyms()


def test_rows_with_null_result_id_are_quarantined(spark, tmp_path):
    rows = [Result(raw_score=1.0), Result(raw_score=2.0), *[Result(result_id=None)] * 2]
    latest_df = write_latest_results(results(spark, rows), str(tmp_path))
    assert_same_rows(latest_df, [(*rows[1], 2)])
    assert_same_rows(spark.read.parquet(str(tmp_path / "unidentified")), rows[2:])
