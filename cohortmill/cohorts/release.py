"""De-identified, k-anonymous release of results for external researchers."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import education_code
from cohortmill.functions.numbers import age_decade
from cohortmill.operators.bounded import create_local_table
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.sizing import materialise
from cohortmill.sources.csv import read_back, write_csv
from cohortmill.tally import ObservedMetrics

log = logging.getLogger(__name__)

MIN_GROUP_SIZE = 5
MIN_SECRET_BYTES = 16
QUASI_IDENTIFIERS = ("gender", "country", "age_decade", "education_level")

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


@dataclass(frozen=True)
class ReleaseResult:
    """The released rows, their count, and the number of rows suppressed for each reason."""

    rows: DataFrame
    released_rows: int
    withheld_in_small_groups: int
    withheld_without_participant: int


def pseudonym(spark: SparkSession, identifier: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of an identifier.

    The key is passed to tasks as data rather than as a literal, which keeps it out of query plans
    and event logs. The same secret produces the same pseudonyms, so releases can be linked.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret must have at least {MIN_SECRET_BYTES} bytes")
    if len(secret) > _BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()

    def build_padded_key(pad: int) -> Column:
        key = bytes(byte ^ pad for byte in secret.ljust(_BLOCK_BYTES, b"\0"))
        return create_local_table(spark, [(key,)], "key binary").scalar()

    inner = F.sha2(
        F.concat(
            build_padded_key(_INNER_PAD), identifier.cast("string").cast("binary")
        ),
        256,
    )
    return F.sha2(F.concat(build_padded_key(_OUTER_PAD), F.unhex(inner)), 256)


def write_release(
    results: DataFrame,
    secret: bytes,
    output_path: str,
    min_group_size: int = MIN_GROUP_SIZE,
) -> ReleaseResult:
    """Overwrite ``output_path`` with a de-identified CSV release.

    User IDs are pseudonymised, ages are bucketed by decade, and timestamps and free text are
    dropped. A row is released only if at least ``min_group_size`` participants share its gender,
    country, age decade and education code. Rows with a null ``user_id`` are suppressed because
    their k-anonymity cannot be verified.
    """
    generalised = results.select(
        "user_id",
        "gender",
        "country",
        age_decade(F.col("age")).alias("age_decade"),
        education_code(),
        "subtest_id",
        "raw_score",
        "grand_index",
    )
    group_sizes = generalised.groupBy(*QUASI_IDENTIFIERS).agg(
        F.count_distinct("user_id").alias("group_size"),
        F.count("user_id").alias("known_rows"),
        F.count_if(F.col("user_id").isNull()).alias("unknown_rows"),
    )
    meets_min_size = F.col("group_size") >= min_group_size
    metrics = ObservedMetrics(
        released=F.when(meets_min_size, F.col("known_rows")),
        in_small_groups=F.when(~meets_min_size, F.col("known_rows")),
        unknown=F.col("unknown_rows"),
    )
    groups = materialise(metrics.watch(group_sizes))
    release_rows = lookup_join(
        generalised.where(F.col("user_id").isNotNull()),
        groups.where(meets_min_size).select(*QUASI_IDENTIFIERS, "group_size"),
        QUASI_IDENTIFIERS,
        nulls_match=True,
    ).select(
        pseudonym(results.sparkSession, F.col("user_id"), secret).alias("pseudonym"),
        *generalised.drop("user_id").columns,
        "group_size",
    )
    written = read_back(results.sparkSession, write_csv(release_rows, output_path))

    release = ReleaseResult(
        written, metrics["released"], metrics["in_small_groups"], metrics["unknown"]
    )
    log.info(
        "Released %d rows to %s; withheld %d in small groups and %d without a participant",
        release.released_rows,
        output_path,
        release.withheld_in_small_groups,
        release.withheld_without_participant,
    )
    return release
