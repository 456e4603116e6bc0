"""Read and write CSV files with a header row and RFC 4180 quoting."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortmill.functions.logic import any_of
from cohortmill.functions.names import quoted
from cohortmill.session import temporary_settings
from cohortmill.tally import ObservedMetrics

CSV_DIALECT = {"header": "true", "escape": '"', "enforceSchema": "false"}
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}


@dataclass(frozen=True)
class CsvSource:
    """A CSV file, or a folder of files with the same header.

    ``schema`` declares types by column name and avoids a schema inference pass. ``options`` are
    passed to Spark's CSV reader, for example ``nullValue`` or ``multiLine``.
    """

    path: str
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def read_csv(spark: SparkSession, source: CsvSource | str) -> DataFrame:
    """Read CSV with column names from the header, inferring types unless a schema is given.

    The schema is matched to the header by name, so reordered columns cannot swap values, and
    undeclared columns are read as strings. A declared column missing from the header, or a header
    mismatch between files, raises an error.

    Empty fields and values that cannot be parsed as their declared type become null. Short rows
    are padded with nulls and extra fields are dropped. ``NA`` stays a string, since it is a country
    code. Timestamps without a time zone are inferred as ``TIMESTAMP_NTZ``.
    """
    if isinstance(source, str):
        source = CsvSource(source)
    reader = spark.read.options(**{**CSV_DIALECT, **source.options})
    if source.schema is None:
        with temporary_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
            return reader.csv(source.path, inferSchema=True)
    header = reader.csv(source.path).columns
    return reader.csv(source.path, schema=_align_schema_to_header(source, header))


def write_csv(df: DataFrame, path: str) -> CsvSource:
    """Overwrite ``path`` with ``df`` as CSV and return a ``CsvSource`` for reading it back.

    ``multiLine`` makes files unsplittable, so it is enabled only if a value contains a line break.
    """
    string_cols = [
        F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    metrics = ObservedMetrics(
        line_breaks=any_of(
            col.contains("\n") | col.contains("\r") for col in string_cols
        )
    )
    # Casting to string also preserves microseconds and is twice as fast as the writer's formatting.
    ntz_col_names = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = metrics.watch(df).withColumns(
        {name: F.col(quoted(name)).cast("string") for name in ntz_col_names}
    )
    output_df.write.options(**CSV_DIALECT, **_LOSSLESS_WRITE_OPTIONS).csv(
        path, mode="overwrite"
    )
    options = {"multiLine": "true", "lineSep": "\n"} if metrics["line_breaks"] else {}
    return CsvSource(path, df.schema, options)


def read_back(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read :func:`write_csv` output losslessly, keeping empty strings distinct from nulls."""
    null_sentinel_option = {"nullValue": uuid.uuid4().hex}
    return read_csv(
        spark, replace(source, options={**source.options, **null_sentinel_option})
    )


def _align_schema_to_header(source: CsvSource, header: list[str]) -> StructType:
    declared_schema = source.schema
    if isinstance(declared_schema, str):
        declared_schema = StructType.fromDDL(declared_schema)
    types = {column.name.lower(): column.dataType for column in declared_schema}
    missing = types.keys() - {name.lower() for name in header}
    if missing:
        raise ValueError(
            f"the header of {source.path} lacks {', '.join(sorted(missing))}"
        )
    return StructType(
        [StructField(name, types.get(name.lower(), StringType())) for name in header]
    )
