"""End-to-end tests for the CSV-to-Parquet extract job. All input data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cohortmill.operators.filters import GreaterThan, Equals
from cohortmill.plans.extract import run_extract
from cohortmill.session import temporary_settings
from cohortmill.sources.csv import CsvSource, write_csv
from cohortmill.sources.parquet import load_table
from cohortmill.sql_definitions import load_sql_definition
from tests.building import CSV_HEADER, NAN
from tests.comparing import assert_matches_sql, assert_same_rows, open_tables

LOOKUP_CSV = "education_level,description\n6,Master's degree\n7,Ph.D.\n8,Associate's degree\n99,Other\n"

BOUNDARY_CASES_CSV = f"""{CSV_HEADER}
1,45.0,f,7.0,US,350.0,101.0
1,45.0,f,7.0,US,350.0,101.0
2,30.0,f,7.0,US,350.0,102.0
3,30.5,f,7.0,US,300.5,103.0
4,45.0,f,7.0,US,300.0,104.0
5,45.0,f,6.0,US,350.0,105.0
6,45.0,f,8.0,US,350.0,106.0
7,45.0,f,99.0,US,350.0,107.0
8,45.0,f,12.0,US,350.0,108.0
9,45.0,f,6.5,US,350.0,109.0
10,45.0,f,7.9,US,350.0,110.0
11,45.0,m,7.0,US,350.0,111.0
12,45.0,F,7.0,US,350.0,112.0
13,45.0,f,7.0,us,350.0,113.0
14,45.0,f,7.0,CA,350.0,114.0
15,,f,7.0,US,350.0,115.0
16,45.0,,7.0,US,350.0,116.0
17,45.0,f,,US,350.0,117.0
18,45.0,f,7.0,,350.0,118.0
19,45.0,f,7.0,US,,119.0
20,45.0,f,7.0,US,350.0,
21,45.0,f,7.0,US,NaN,121.0
"""


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture
def extract(spark, tmp_path):
    def run(results_csv, lookup_csv=LOOKUP_CSV, schema=None, **options):
        (tmp_path / "results.csv").write_text(results_csv)
        (tmp_path / "degrees.csv").write_text(lookup_csv)
        source = CsvSource(str(tmp_path / "results.csv"), schema)
        output_dir = str(tmp_path / "out")
        report = run_extract(
            spark, source, str(tmp_path / "degrees.csv"), output_dir, **options
        )
        return spark.read.parquet(output_dir), report

    return run


def get_stage_counts(report):
    return report.raw_rows, report.lookup_rows, report.filtered_rows, report.joined_rows


def test_boundary_cases(extract, either_ansi_mode):
    cohort_df, report = extract(BOUNDARY_CASES_CSV)
    assert_same_rows(
        cohort_df,
        [
            (7, 1, 45.0, "Female", "US", 350.0, 101.0, "Ph.D."),
            (7, 1, 45.0, "Female", "US", 350.0, 101.0, "Ph.D."),
            (7, 3, 30.5, "Female", "US", 300.5, 103.0, "Ph.D."),
            (8, 6, 45.0, "Female", "US", 350.0, 106.0, "Associate's degree"),
            (99, 7, 45.0, "Female", "US", 350.0, 107.0, "Other"),
            (12, 8, 45.0, "Female", "US", 350.0, 108.0, None),
            (6, 9, 45.0, "Female", "US", 350.0, 109.0, "Master's degree"),
            (7, 10, 45.0, "Female", "US", 350.0, 110.0, "Ph.D."),
            (7, 20, 45.0, "Female", "US", 350.0, None, "Ph.D."),
            (7, 21, 45.0, "Female", "US", NAN, 121.0, "Ph.D."),
        ],
    )
    assert get_stage_counts(report) == (22, 4, 10, 10)
    assert report.schema == (
        "struct<education_level:int,user_id:int,age:double,gender:string,country:string,"
        "raw_score:double,grand_index:double,degree_description:string>"
    )


def test_uncastable_education_level_becomes_null_and_keeps_row(
    extract, either_ansi_mode
):
    cohort_df, _ = extract(f"{CSV_HEADER}\n1,45,f,NaN,US,350,1\n2,45,f,1e12,US,350,1\n")
    assert_same_rows(
        cohort_df.select("education_level", "degree_description"), [(None, None)] * 2
    )


def test_handles_numeric_columns_inferred_as_strings_due_to_na_markers(
    extract, either_ansi_mode
):
    cohort_df, _ = extract(BOUNDARY_CASES_CSV.replace("15,,f,7.0", "15,NA,f,n/a"))
    assert sorted(row.user_id for row in cohort_df.collect()) == [
        1,
        1,
        3,
        6,
        7,
        8,
        9,
        10,
        20,
        21,
    ]
    assert cohort_df.where("user_id = 10").first().degree_description == "Ph.D."
    assert dict(cohort_df.dtypes)["age"] == "string"


def test_short_rows_are_padded_and_long_rows_truncated(extract):
    cohort_df, _ = extract(
        f"{CSV_HEADER}\n1,45,f,7,US,350\n2,45,f,7,US,350,99,surplus\n"
    )
    assert_same_rows(cohort_df.select("user_id", "grand_index"), [(1, None), (2, 99)])


def test_header_only_input_writes_empty_cohort_with_schema(extract, either_ansi_mode):
    cohort_df, report = extract(CSV_HEADER)
    assert get_stage_counts(report) == (0, 4, 0, 0)
    assert cohort_df.isEmpty() and cohort_df.columns[-1] == "degree_description"


def test_duplicate_lookup_key_increases_joined_row_count(extract):
    _, report = extract(BOUNDARY_CASES_CSV, LOOKUP_CSV + "7,Doctorate\n")
    assert get_stage_counts(report) == (22, 5, 10, 16)


def test_stage_counts_are_correct_without_broadcast_join(extract, as_if_large):
    assert get_stage_counts(
        extract(BOUNDARY_CASES_CSV, LOOKUP_CSV + "7,Doctorate\n")[1]
    ) == (22, 5, 10, 16)
    assert get_stage_counts(extract(f"{CSV_HEADER}\n1,20,f,7,US,350,1\n")[1]) == (
        1,
        4,
        0,
        0,
    )


def test_extra_columns_are_preserved(extract):
    cohort_df, _ = extract(
        f'description,{CSV_HEADER},device.os\n" a, ""b"" ",1,45,f,7,US,350,1,c:\\\n'
    )
    row = cohort_df.first()
    assert (row.description, row["device.os"], row[-1]) == (' a, "b" ', "c:\\", "Ph.D.")


def test_schema_resolves_by_name_and_preserves_unlisted_columns(extract):
    results_csv = (
        "RAW_SCORE,age,gender,education_level,country,site\n350,45,f,7,US,007\n"
    )
    cohort_df, _ = extract(
        results_csv, schema="age double, raw_score double, education_level double"
    )
    assert_same_rows(cohort_df, [(7, 350.0, 45.0, "Female", "US", "007", "Ph.D.")])


def test_custom_criteria_select_different_cohort(extract):
    cohort_df, _ = extract(
        BOUNDARY_CASES_CSV, criteria=[Equals("gender", "m"), GreaterThan("age", 40)]
    )
    assert_same_rows(cohort_df.select("user_id", "gender"), [(11, "Male")])


def test_output_is_overwritten_with_unpartitioned_snappy_parquet(extract, tmp_path):
    extract(BOUNDARY_CASES_CSV)
    cohort_df, _ = extract(f"{CSV_HEADER},site\n1,45,f,7,US,350,1,x\n")
    assert cohort_df.count() == 1 and "site" in cohort_df.columns
    (file,) = (tmp_path / "out").glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_missing_column_leaves_existing_output_unchanged(spark, extract, tmp_path):
    extract(BOUNDARY_CASES_CSV)
    with pytest.raises(AnalysisException, match="gender"):
        extract(BOUNDARY_CASES_CSV.replace("gender", "sex"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_mid_job_read_failure_leaves_existing_output_unchanged(
    spark, extract, tmp_path
):
    extract(BOUNDARY_CASES_CSV)
    (tmp_path / "results-2.csv").write_text(
        BOUNDARY_CASES_CSV.replace("user_id,age", "age,user_id")
    )
    glob_source = CsvSource(str(tmp_path / "results*.csv"), "age double")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_extract(
            spark, glob_source, str(tmp_path / "degrees.csv"), str(tmp_path / "out")
        )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_full_extract_with_inferred_schema_matches_reference_sql(
    spark, small_tables, tmp_path
):
    input_paths = [
        write_csv(load_table(spark, small_tables, name), str(tmp_path / name)).path
        for name in ("battery", "degrees")
    ]
    run_extract(spark, *input_paths, str(tmp_path / "out"))
    cohort_df = spark.read.parquet(str(tmp_path / "out"))
    assert dict(cohort_df.dtypes)["taken_at"] == "timestamp_ntz"
    reference_sql = load_sql_definition("extracted_cohort")
    assert_matches_sql(
        cohort_df, open_tables(small_tables), reference_sql, same_types=False
    )
