"""Detect duplicate and truncated uploads so that their results are not loaded twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.landing.headers import file_headers
from cohortmill.operators.joins import lookup_join, summary_join
from cohortmill.operators.ordered import group_sum, running_sum, add_window_measures
from cohortmill.operators.sizing import SizedTable, materialise
from cohortmill.sources.workspace import materialize

# Wide enough for a 64-bit hash, so that sums of hashes cannot overflow.
_HASH_SUM_TYPE = "decimal(20,0)"

# Maximum number of seeds to try when hash collisions cause false truncated-file matches.
_MAX_HASH_ATTEMPTS = 3


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the first file, by path, with the same header and lines in any order.

    Files are grouped by an order-independent fingerprint that is aggregated map-side. Only files
    that share a fingerprint have their lines shuffled, to rule out hash collisions.
    """
    is_duplicate = F.col("original_path") != F.col("file_path")
    return _group_identical_files(lines, seed=0).select(
        "file_path", "n_lines", "original_path", is_duplicate.alias("is_repeat")
    )


def find_truncated_files(lines: DataFrame) -> DataFrame:
    """Find files that are a strict prefix of another file, as left by an interrupted upload.

    A file may be truncated mid-line. ``full_path`` is the matching file with the most lines, with
    ties broken by path. Header-only files are ignored.

    To avoid comparing all pairs of files, a running sum of line hashes fingerprints every prefix,
    and files are joined on that prefix hash. Each match is then verified against the line text.
    """
    numbered_lines = materialise(
        add_window_measures(
            lines.select("file_path", "line_no", "line_text"),
            ["file_path"],
            ["line_no"],
            place=running_sum(F.lit(1)),
            n_lines=group_sum(F.lit(1)),
        )
    )
    for seed in range(_MAX_HASH_ATTEMPTS):
        candidates = materialise(_find_prefix_candidates(numbered_lines, seed))
        false_matches = materialise(_find_false_matches(numbered_lines.df, candidates))
        if not false_matches.rows:
            break
    verified = lookup_join(candidates.df, false_matches, ["file_path"], "left_anti")
    return verified.select("file_path", "n_lines", "full_path", "full_lines")


def deduplicate_files(lines: DataFrame) -> DataFrame:
    """Drop all lines that belong to duplicate or truncated files."""
    duplicates = find_duplicate_files(lines).where("is_repeat").select("file_path")
    redundant_files = duplicates.union(find_truncated_files(lines).select("file_path"))
    return summary_join(lines, redundant_files, ["file_path"], "left_anti")


def _find_prefix_candidates(numbered_lines: SizedTable, seed: int) -> DataFrame:
    """Find files that may be a prefix of another file.

    The last line must be a prefix of the other file's line at the same position, and the preceding
    lines must have the same hash.
    """
    line_hash = F.xxhash64("place", _line_hash(seed)).cast(_HASH_SUM_TYPE).alias("hash")
    hashed = numbered_lines.df.select("file_path", "place", "n_lines", line_hash)
    running_hashes = add_window_measures(
        hashed, ["file_path"], ["place"], total=running_sum(F.col("hash"))
    )
    prefix_hash = (F.col("total") - F.col("hash")).alias("before")
    prefixes = materialize(
        running_hashes.select("file_path", "place", "n_lines", prefix_hash)
    )

    join_keys = ["place", "before"]
    is_last = F.col("place") == F.col("n_lines")
    last_line_keys = (
        prefixes.where(is_last & (F.col("place") > 1)).select(*join_keys).distinct()
    )
    matched_prefixes = summary_join(
        prefixes, last_line_keys, join_keys, "left_semi"
    ).drop("n_lines")
    candidate_lines = materialize(
        summary_join(numbered_lines.df, matched_prefixes, ["file_path", "place"])
    )

    # Generate line prefixes only at the lengths of last lines that have the same join key.
    line_length = F.length("line_text")
    prefix_length = F.col("cut")
    prefix_lengths = (
        candidate_lines.where(is_last)
        .select(*join_keys, line_length.alias("cut"))
        .distinct()
    )
    longest_first = F.struct(-F.col("n_lines"), "file_path")
    full_files = (
        summary_join(candidate_lines, prefix_lengths, join_keys)
        .where(
            ((prefix_length == line_length) & ~is_last)
            | prefix_length.between(1, line_length - 1)
        )
        .groupBy(*join_keys, F.left("line_text", prefix_length).alias("line_text"))
        .agg(
            F.min_by("file_path", longest_first).alias("full_path"),
            F.max("n_lines").alias("full_lines"),
        )
    )
    candidates = summary_join(
        candidate_lines.where(is_last), full_files, [*join_keys, "line_text"]
    )
    return candidates.select("file_path", "n_lines", "full_path", "full_lines")


def _find_false_matches(numbered_lines: DataFrame, candidates: SizedTable) -> DataFrame:
    """Find candidates that differ from their matched full file on any line before their last."""
    join_keys = ["full_path", "place", "line_text"]
    complete_lines = numbered_lines.where(F.col("place") < F.col("n_lines"))
    candidate_lines = lookup_join(
        complete_lines, candidates.select("file_path", "full_path"), ["file_path"]
    )
    full_file_lines = numbered_lines.withColumnRenamed("file_path", "full_path").select(
        *join_keys
    )
    full_file_lines = lookup_join(
        full_file_lines, candidates.select("full_path"), ["full_path"], "left_semi"
    )
    return (
        summary_join(candidate_lines, full_file_lines, join_keys, "left_anti")
        .select("file_path")
        .distinct()
    )


def _group_identical_files(lines: DataFrame, seed: int) -> DataFrame:
    """Group identical files by fingerprint, rehashing groups with collisions under a new seed."""
    files = materialize(_group_by_fingerprint(lines, seed))
    collisions = _find_collision_groups(lines, files.where(F.col("n_files") > 1))
    if collisions.isEmpty():
        return files
    collisions = materialize(collisions)
    colliding_files = lookup_join(
        files, collisions, ["original_path"], "left_semi"
    ).select("file_path")
    regrouped = _group_identical_files(
        summary_join(lines, colliding_files, ["file_path"], "left_semi"), seed + 1
    )
    return lookup_join(files, collisions, ["original_path"], "left_anti").unionByName(
        regrouped
    )


def _group_by_fingerprint(lines: DataFrame, seed: int) -> DataFrame:
    group_cols = ["header", "n_lines", "fingerprint"]
    fingerprint = F.sum(_line_hash(seed).cast(_HASH_SUM_TYPE)).alias("fingerprint")
    files = materialize(file_headers(lines, F.count("*").alias("n_lines"), fingerprint))
    groups = files.groupBy(*group_cols).agg(
        F.min("file_path").alias("original_path"), F.count("*").alias("n_files")
    )
    return summary_join(files, groups, group_cols).select(
        "file_path", "n_lines", "original_path", "n_files"
    )


def _find_collision_groups(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Find fingerprint groups in which a line's occurrence count differs between files."""
    return (
        lookup_join(lines, files, ["file_path"])
        .groupBy("original_path", "n_files", "line_text", "file_path")
        .agg(F.count("*").alias("occurrences"))
        .groupBy("original_path", "n_files", "line_text", "occurrences")
        .agg(F.count("*").alias("agreeing_files"))
        .where(F.col("agreeing_files") != F.col("n_files"))
        .select("original_path")
        .distinct()
    )


def _line_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "line_text")
