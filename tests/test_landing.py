"""Landed CSV lines. The files here are made up, and the broken lines are broken on purpose."""

import csv
import io
import random

from pyspark.sql import functions as F

from cohortmill.functions.csv_fields import has_bad_quotes, parse_field, split_fields
from cohortmill.landing import deliveries, loading, queries
from cohortmill.landing.lines import read_lines
from cohortmill.operators.bounded import create_local_table
from cohortmill.operators.filters import Equals
from cohortmill.session import temporary_settings
from tests.building import (
    DEGREES,
    CSV_HEADER,
    INF,
    NAN,
    make_line_rows,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows


def make_landing_df(spark, files):
    return table(spark, "battery_lines", make_line_rows(files))


def evaluate(spark, column_fn, texts):
    df = create_local_table(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices(',"\\ aé🙂', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(500)
    ]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        assert evaluate(spark, split_fields, buffer.getvalue().splitlines()) == records
        assert not any(evaluate(spark, has_bad_quotes, buffer.getvalue().splitlines()))


def test_unclosed_quotes_terminate_at_line_end_and_misplaced_quotes_are_literal(spark):
    cases = {
        'a,"b,""c': ["a", 'b,"c'],
        'a,"': ["a", ""],
        'a"b,c"': ['a"b', 'c"'],
        'a""b, "c"': ['a""b', ' "c"'],
        '"a"b,c': ['"a"b', "c"],
    }
    assert evaluate(spark, split_fields, cases) == list(cases.values())
    assert all(evaluate(spark, has_bad_quotes, cases))


def test_split_fields_handles_very_long_lines(spark):
    long_lines = ['"' + 'a""' * 200_000 + '",z', '"a",' * 50_000 + "z"]
    expected = [['a"' * 200_000, "z"], ["a"] * 50_000 + ["z"]]
    assert evaluate(spark, split_fields, long_lines) == expected
    assert not any(evaluate(spark, has_bad_quotes, long_lines))


def test_parse_field_accepts_only_standard_numeric_formats(spark):
    double_cases = {
        " 41 ": 41.0,
        "-.5": -0.5,
        "5.": 5.0,
        "+1E2": 100.0,
        "1e999": INF,
        "NaN": NAN,
    }
    double_cases |= dict.fromkeys(
        ["", " ", ".", "NA", "nan", "inf", "4,5", "7d", "0x1p3"]
    )
    double_cases |= dict.fromkeys(["\t1", "１", "1\n"])
    bigint_cases = {" +7 ": 7, "007": 7, str(-(2**63)): -(2**63)}
    bigint_cases |= dict.fromkeys(["7.0", "1e3", str(2**63), "-"])
    for dtype, cases in [("double", double_cases), ("bigint", bigint_cases)]:
        parsed = evaluate(
            spark, lambda field, dtype=dtype: parse_field(field, dtype), cases
        )
        assert_same_rows(zip(cases, parsed), cases.items())


def test_strict_load_preserves_all_header_columns(spark, tmp_path):
    column_names = [
        "description",
        "device os",
        "a.b`c",
        "reason_2",
        *(f"extra{i}" for i in range(150)),
    ]
    header = ",".join(column_names)
    files = {"a": ["Site,age,AGE,reason,", "x,1,2,y,z"], "b": [header, header.upper()]}
    accepted_df = loading.load_strictly(
        make_landing_df(spark, files), str(tmp_path)
    ).accepted
    row_a, row_b = accepted_df.orderBy("file_path").collect()
    assert (row_a.site, row_a.age, row_a.user_id, row_a.reason_3, row_a["_2"]) == (
        "x",
        1.0,
        None,
        "y",
        "z",
    )
    assert row_a.other_fields == [("age", "2")]
    assert [row_b[name] for name in column_names] == [
        name.upper() for name in column_names
    ]


def test_cohort_output_preserves_source_description_column(spark, tmp_path):
    rows = make_line_rows(
        {"a": [CSV_HEADER + ",description", "1,45,f,7,US,350,100,own text"]}
    )
    tables_dir = write_tables(tmp_path, battery_lines=rows, degrees=DEGREES)
    queries.raw_files_cohort_etl(spark, tables_dir, str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        output_df.select("description", "degree_description"), [("own text", "Doctor")]
    )


def test_line_prefilter_keeps_equal_values_in_different_formats(spark):
    files = {"a": ["country,age", '"U""S",4.5e1', 'U"S,45', "US,45", '"U""S",46']}
    criteria = [Equals("country", 'U"S'), Equals("age", "45.0")]
    cohort_df = loading.load_cohort(make_landing_df(spark, files), criteria)
    assert_same_rows(cohort_df.select("line_no"), [(1,), (2,)])


def test_each_line_is_either_loaded_or_quarantined(spark, tmp_path):
    data_lines = ["1, 45 ", ",", "", "user_id,age", '1,"45', "1", "1.0,45", "1, "]
    files = {"a": ["user_id,age", *data_lines], "bare": ["user_id"]}
    load_result = loading.load_strictly(make_landing_df(spark, files), str(tmp_path))
    accepted_df = load_result.accepted.select("line_no", "user_id", "age")
    assert_same_rows(accepted_df, [(1, 1, 45.0), (2, None, None)])
    reasons = [
        "blank",
        "repeated_header",
        "bad_quotes",
        "field_count",
        "bad_number",
        "bad_number",
    ]
    assert_same_rows(
        load_result.quarantined.select("line_text", "reason"),
        zip(data_lines[2:], reasons),
    )
    assert_same_rows(load_result.counts_by_file, [("a", 2, 6), ("bare", 0, 0)])


def test_duplicate_file_detection_handles_hash_collisions(spark, monkeypatch):
    original_hash = deliveries._line_hash

    def collide_on_first_seed(seed):
        return original_hash(seed) if seed else F.lit(0)

    monkeypatch.setattr(deliveries, "_line_hash", collide_on_first_seed)
    files = {
        "a": list("hxxy"),
        "b": list("hxyy"),
        "c": list("hyxx"),
        "d": ["h"],
        "e": ["h"],
    }
    duplicates_df = deliveries.find_duplicate_files(make_landing_df(spark, files))
    assert_same_rows(
        duplicates_df.select("file_path", "original_path"), zip("abcde", "abadd")
    )


def test_truncated_file_maps_to_longest_file_with_matching_prefix(spark, as_if_large):
    contents = {
        "a": "hx",
        "b": "hxy",
        "c": "hxyz",
        "d": "hxyz",
        "e": "hxz",
        "f": "gx",
        "g": "h",
    }
    files = {path: list(content) for path, content in contents.items()}
    truncated_df = deliveries.find_truncated_files(make_landing_df(spark, files))
    assert_same_rows(truncated_df, [("a", 2, "c", 4), ("b", 3, "c", 4)])


def test_mid_line_truncation_is_detected_regardless_of_line_numbering(spark):
    rows = make_line_rows({"full": ["h", "1,45", "2,50"], "other": ["h", "1,45", "3"]})
    rows += make_line_rows(
        {"in last": ["h", "1,45", "2,"], "in first": ["h", "1"]}, first_line_no=1
    )
    rows += [("gaps", 10, "h"), ("gaps", 20, "1,45")]
    truncated_df = deliveries.find_truncated_files(table(spark, "battery_lines", rows))
    line_counts = {"in last": 3, "in first": 2, "gaps": 2}
    assert_same_rows(
        truncated_df,
        [(path, n_lines, "full", 3) for path, n_lines in line_counts.items()],
    )


def test_truncated_file_detection_handles_hash_collisions(spark, monkeypatch):
    original_hash = deliveries._line_hash
    monkeypatch.setattr(
        deliveries, "_line_hash", lambda seed: original_hash(seed) * F.lit(seed)
    )
    files = {"a": list("hxz"), "b": list("hyzzz"), "c": list("hxzz"), "d": list("hwz")}
    assert_same_rows(
        deliveries.find_truncated_files(make_landing_df(spark, files)),
        [("a", 3, "c", 4)],
    )


def test_deduplicate_files_removes_duplicate_and_truncated_files(spark):
    unique_files = {"a": ["h", "x", "y"], "c": ["x", "h", "y"]}
    lines_df = make_landing_df(
        spark, {**unique_files, "b": ["h", "y", "x"], "d": ["h", "y"]}
    )
    assert_same_rows(
        deliveries.deduplicate_files(lines_df), make_line_rows(unique_files)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "big.csv": [CSV_HEADER, "", *map(str, range(3000))],
        "small.csv": [CSV_HEADER],
    }
    (tmp_path / "day").mkdir()
    for name, lines in files.items():
        (tmp_path / "day" / name).write_text("\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(tmp_path))
    actual_df = lines_df.withColumn(
        "file_path", F.substring_index("file_path", "/", -1)
    )
    assert_same_rows(actual_df, make_line_rows(files))
