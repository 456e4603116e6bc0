"""Small tables for tests. All rows here are made up, and the broken ones are broken on purpose."""

import random
from collections import namedtuple
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators.bounded import create_local_table
from cohortmill.plans.refresh import RefreshConfig

NAN, INF = float("nan"), float("inf")

_DOCUMENTED_SCHEMA = (
    "user_id bigint, age double, gender string, education_level double, country string, "
    "raw_score double, grand_index double"
)
SCHEMAS = {
    "battery": f"{_DOCUMENTED_SCHEMA}, result_id bigint, sitting_id bigint, subtest_id bigint, "
    "taken_at timestamp_ntz, received_at timestamp_ntz, remark string",
    "battery_changes": "change_id bigint, result_id bigint, op string, changed_at timestamp_ntz, "
    f"{_DOCUMENTED_SCHEMA}",
    "battery_lines": "file_path string, line_no bigint, line_text string",
    "withdrawals": "user_id bigint, requested_at timestamp_ntz",
    "degrees": "education_level int, description string",
    "subtests": "subtest_id bigint, subtest_name string, skill_area string, is_core boolean, "
    "lower_is_better boolean, min_score int, max_score int",
    "cohort_rules": "cohort_name string, gender string, country string, age_above int, "
    "education_above int, score_above int",
    "weight_targets": "trait string, category string, population bigint",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

CSV_HEADER = "user_id,age,gender,education_level,country,raw_score,grand_index"
NOON = datetime(2024, 5, 1, 12)
DEGREES = [(6, "Master"), (7, "Doctor"), (8, "Associate"), (99, "Other")]
SUBTESTS = [
    (1, "Recall", "memory", True, False, 0, 700),
    (2, "Maze", "speed", True, True, 60, 1500),
    (3, "Ladder", "reasoning", True, False, 0, 600),
    (4, "Watch", "speed", False, True, 120, 2000),
    (5, "Dial", "spatial", False, False, 350, 350),
    (6, "Unused", "language", False, False, 0, 90),
]

# A row of the results export. The defaults meet the main study's cohort criteria.
Result = namedtuple(
    "Result",
    [column.split()[0] for column in SCHEMAS["battery"].split(", ")],
    defaults=[1, 45.0, "f", 7.0, "US", 350.0, 100.0, 1, 1, 1, NOON, NOON, None],
)
# A row of the change feed. The defaults also meet the cohort criteria.
Change = namedtuple(
    "Change",
    [column.split()[0] for column in SCHEMAS["battery_changes"].split(", ")],
    defaults=[1, 1, "upsert", NOON, *Result()[:7]],
)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return create_local_table(spark, rows, SCHEMAS[name])


def results(spark: SparkSession, rows: list[Result]) -> DataFrame:
    """Create a DataFrame from rows using the results export schema."""
    return table(spark, "battery", rows)


def make_line_rows(files: dict[str, list[str]], first_line_no: int = 0) -> list[tuple]:
    """Convert a mapping of file paths to raw lines into ``battery_lines`` rows."""
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, first_line_no)
    ]


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Unspecified tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        arrays = {
            column: pa.array(
                [row[i] for row in rows.get(name, [])], _ARROW_TYPES[dtype]
            )
            for i, (column, dtype) in enumerate(columns)
        }
        pq.write_table(pa.table(arrays), folder / f"{name}.parquet")
    return str(folder)


def write_export(config: RefreshConfig, n_members: int) -> None:
    """Write the refresh job's source CSV with ``n_members`` cohort rows and one non-cohort row."""
    rows = [f"{user_id},45,f,7,US,350,100" for user_id in range(n_members)] + [
        "0,20,m,1,CA,1,1"
    ]
    Path(config.source_root, config.results_file).write_text(
        "\n".join([CSV_HEADER, *rows])
    )


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all tables with many nulls, NaNs, ties, duplicates, boundary values and hot keys."""
    rng = random.Random(seed)
    battery = [_generate_edge_case_result(rng) for _ in range(1500)]
    battery += (
        rng.choices(battery, k=100)
        + [Result(user_id=3, result_id=7, sitting_id=2)] * 60
    )
    battery.append(Result(*[None] * len(Result._fields)))
    rng.shuffle(battery)
    changes = [_generate_edge_case_change(rng, change_id) for change_id in range(200)]
    changes += rng.choices(changes, k=40)
    rng.shuffle(changes)
    edge_case_degrees = [
        (8, 'Short, "odd" \\'),
        (11, None),
        (12, ""),
        (14, "x"),
        (None, "No"),
    ]
    return {
        "battery": battery,
        "battery_changes": changes,
        "battery_lines": _generate_edge_case_lines(rng),
        "withdrawals": [
            (rng.randrange(1, 140), _generate_edge_case_timestamp(rng))
            for _ in range(25)
        ]
        * 2,
        "degrees": [*DEGREES, *edge_case_degrees],
        "subtests": SUBTESTS,
        "cohort_rules": [
            ("main", "f", "US", 30, 6, 300),
            ("Main", "f", "US", 30, 6, 300),
            ("all/every=one", None, None, None, None, None),
            ("007", None, "NA", None, None, None),
            ("", "m", None, 60, None, None),
            ("nobody", "f", "AQ", 30, 6, 300),
            ("élite", None, None, None, 8, 550),
        ],
        "weight_targets": [
            *(
                ("gender", name, population)
                for name, population in [("f", 51), ("m", 49), ("F", 0)]
            ),
            *(
                ("country", name, population)
                for name, population in [("US", 70), ("NA", 5), ("AQ", 25)]
            ),
            *(
                ("age_decade", str(decade), 100 - decade)
                for decade in (0, 30, 40, 60, 120)
            ),
        ],
    }


def _sample_with_outliers(rng: random.Random, typical_values: list, outliers: list):
    return rng.choice(typical_values if rng.random() < 0.85 else [None, *outliers])


def _generate_skewed_id(rng: random.Random, n_ids: int) -> int | None:
    return _sample_with_outliers(
        rng, [0, rng.randrange(n_ids), rng.randrange(n_ids)], [2**62 + 1, 2**62, -5]
    )


def _generate_edge_case_timestamp(rng: random.Random) -> datetime:
    # Cluster around a daily run, month ends, and the hours skipped or repeated by daylight saving.
    base_time = rng.choice(
        [
            "01-31T23:30",
            "02-29T06:00",
            "03-10T02:00",
            "07-01T00:00",
            "11-03T01:30",
            "12-01T00:00",
        ]
    )
    offset = timedelta(minutes=30 * rng.choice([-1, 0, 0, 1, 2, 48]))
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 250_000]))
    return datetime.fromisoformat(f"2024-{base_time}") + offset + jitter


def _generate_edge_case_result(rng: random.Random) -> Result:
    return Result(
        user_id=_generate_skewed_id(rng, 120),
        age=_sample_with_outliers(
            rng,
            [31.0, 33.0, 35.0, 41.0, 64.0],
            [30.0, 30.5, -0.0, -1.0, 120.0, NAN, INF],
        ),
        gender=_sample_with_outliers(rng, ["f", "m"], ["F", " f", "", "ｆ", "Female"]),
        education_level=_sample_with_outliers(
            rng,
            [4.0, 7.0, 7.0, 8.0, 99.0],
            [6.0, 6.5, 7.9, -0.5, 11.0, 12.0, 1e12, NAN, -INF],
        ),
        country=_sample_with_outliers(rng, ["US"], ["us", "US ", "NA", ""]),
        raw_score=_sample_with_outliers(
            rng,
            [float(rng.randrange(290, 370, 2))],
            [300.5, 0.0, -0.0, 700.0, 99999.0, NAN, INF],
        ),
        grand_index=_sample_with_outliers(
            rng, [rng.randrange(320, 480) / 4], [NAN, -INF]
        ),
        result_id=_generate_skewed_id(rng, 900),
        sitting_id=_generate_skewed_id(rng, 150),
        subtest_id=_sample_with_outliers(rng, [1, 2, 3], [4, 4, 5, 77]),
        taken_at=_sample_with_outliers(
            rng, [_generate_edge_case_timestamp(rng)], [NOON]
        ),
        received_at=_sample_with_outliers(
            rng, [_generate_edge_case_timestamp(rng)], [NOON]
        ),
        remark=_sample_with_outliers(
            rng,
            [None],
            [' a, "b" ', "c:\\", '\\"', "", " ", "#", "NA", "🙂é", "x" * 30_000],
        ),
    )


def _generate_edge_case_change(rng: random.Random, change_id: int) -> Change:
    op = rng.choice(["upsert", "upsert", "delete", "DELETE"])
    values = [None] * 7 if op == "delete" else _generate_edge_case_result(rng)[:7]
    result_id = rng.choice([0, rng.randrange(40), rng.randrange(880, 920)])
    return Change(change_id, result_id, op, _generate_edge_case_timestamp(rng), *values)


def _generate_edge_case_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "",
        "NA",
        " 41 ",
        '"41,5"',
        '"77"',
        "NaN",
        "nan",
        "1e3",
        "4e",
        "-.5",
        "5.",
        "+7",
        "7d",
    ]
    edge_cases += ["Infinity", "0x10", " ", "2147483648", "9223372036854775808"]
    edge_cases += ['a"b', '"a"b', '"a""b', '""']

    def generate_line() -> str:
        valid_fields = ["12", "45.0", "f", "8", "US", "350", "101.5", '"x, ""y"""']
        fields = [
            field if rng.random() < 0.9 else rng.choice(edge_cases)
            for field in valid_fields
        ]
        return ",".join(fields[: rng.choice([0, 3, 7, 7, 7, 7, 8, 8])])

    body = [generate_line() for _ in range(300)]
    files = {
        "plain.csv": [CSV_HEADER, *body, CSV_HEADER],
        "again.csv": [CSV_HEADER, CSV_HEADER, *reversed(body)],
        "cut.csv": [CSV_HEADER, *body],
        "upper.csv": [CSV_HEADER.upper() + ",Description", *body[:60]],
        "quoted.csv": [
            ",".join(f'"{name}"' for name in CSV_HEADER.split(",")),
            *body[:60],
        ],
        "swapped.csv": [
            "user_id,raw_score,gender,education_level,country,age",
            *body[60:120],
        ],
        "repeats.csv": [CSV_HEADER + ",AGE", *body[120:180]],
        "odd names.csv": ['user_id, age,sex,"a,b",,line_no,sex', *body[180:200]],
        "no header.csv": ["", *body[:5]],
        "bare-1.csv": [CSV_HEADER],
        "bare-2.csv": [CSV_HEADER],
        "types.csv": [
            "a,b,c,d,e",
            "1,1,1,1,",
            " -2147483648,2147483648,9223372036854775808,NaN,",
        ],
    }
    rows = make_line_rows(files, first_line_no=3)
    rng.shuffle(rows)
    return rows
