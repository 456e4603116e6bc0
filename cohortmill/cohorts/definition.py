"""Results export schema, main study inclusion criteria and code-to-label decoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.numbers import truncate_to_int
from cohortmill.operators.columns import cast_key, recode, rename_columns
from cohortmill.operators.filters import GreaterThan, Criteria, Equals, filter_rows
from cohortmill.operators.joins import lookup_join

# Documented schema of a results export, in column order.
DOCUMENTED_COLUMNS = {
    "user_id": "bigint",
    "age": "double",
    "gender": "string",
    "education_level": "double",
    "country": "string",
    "raw_score": "double",
    "grand_index": "double",
}

# Main study inclusion criteria. Education codes are not ordinal: > 6 matches 8 and 99, not just 7.
MAIN_STUDY: Criteria = (
    Equals("gender", "f"),
    GreaterThan("age", 30),
    Equals("country", "US"),
    GreaterThan("education_level", 6),
    GreaterThan("raw_score", 300),
)
SCORE_THRESHOLD = next(
    criterion.bound for criterion in MAIN_STUDY if criterion.column == "raw_score"
)

# The export's gender codes and their labels.
GENDER_LABELS = {"m": "Male", "f": "Female"}

# Columns displayed when validating a published cohort.
VALIDATION_COLUMNS = (
    "user_id",
    "age",
    "gender",
    "degree_description",
    "country",
    "raw_score",
    "grand_index",
)


def education_code() -> Column:
    """Return ``education_level`` truncated to the integer code used by the education lookup."""
    return truncate_to_int(F.col("education_level")).alias("education_level")


def select_cohort(results: DataFrame, criteria: Criteria = MAIN_STUDY) -> DataFrame:
    """Return the results whose raw values meet the criteria."""
    return filter_rows(results, criteria)


def attach_degrees(results: DataFrame, degrees: DataFrame) -> DataFrame:
    """Left join the education lookup to add ``degree_description``.

    All results are preserved: null or unmatched codes get a null label, and duplicate codes in
    ``degrees`` produce one row per label. ``education_level`` is cast to an integer and becomes the
    first column. All other columns pass through, even one named ``description``.
    """
    join_key = "education_level"
    labels = rename_columns(
        cast_key(degrees, join_key), {"description": "degree_description"}
    )
    return lookup_join(cast_key(results, join_key), labels, [join_key], "left")


def decode(results: DataFrame, degrees: DataFrame) -> DataFrame:
    """Map gender codes to labels and add the education label."""
    return attach_degrees(recode(results, "gender", GENDER_LABELS), degrees)


def build_decoded_cohort(
    results: DataFrame, degrees: DataFrame, criteria: Criteria = MAIN_STUDY
) -> DataFrame:
    """Filter, then decode, so an education level of 6.5 passes ``> 6`` and is labelled as 6."""
    return decode(select_cohort(results, criteria), degrees)
