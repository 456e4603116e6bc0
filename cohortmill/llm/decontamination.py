"""Detect benchmark contamination in training texts, allowing for word substitutions.

A document overlaps a benchmark item if they share ``window`` consecutive words with at most
``substitutions`` mismatches. Words are lowercased runs of letters and digits. An item too short
for this rule must match in full, and items with fewer than ``min_item_words`` words are ignored
because they are too short to indicate contamination.

This module uses only built-in DataFrame functions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.joins import lookup_join, summary_join
from cohortmill.operators.sizing import materialise
from cohortmill.sources.workspace import materialize

SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"

# Maximum number of 64-bit rows in the Bloom filter, regardless of benchmark size.
BLOOM_FILTER_ROWS = 2**21

_CHUNK_WORDS = 256


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap thresholds and spaced seed masks, in which ``#`` hashes a word and ``-`` skips it.

    The masks must be lossless: for every placement of substitutions in a window, at least one mask
    must fit inside the window with all substitutions at ``-`` positions.
    """

    masks: tuple[str, ...] = ("##-####", "###-#--##")
    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self) -> None:
        placements = [
            {offset + position for position in _hashed_positions(mask)}
            for mask in self.masks
            for offset in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"the masks miss substitutions at places {mismatches}")
        if self.min_item_words < self.shortest:
            raise ValueError("no mask fits into the shortest item")

    @property
    def shortest(self) -> int:
        """The length of the shortest mask."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset, in words, from the start of a window to a seed hit inside it."""
        return self.window - self.shortest


def _hashed_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag and match count ``n_items``.

    ``item_id``, ``first_word``, ``last_word`` and ``substitutions`` describe the longest overlap,
    with ties broken by the smallest item id. They are null for clean documents, including those
    with no words or a null id. Rows with the same id are evaluated together.
    """
    detail_columns = ["item_id", "first_word", "last_word", "substitutions"]
    longest_overlap = F.min(
        F.struct(F.col("first_word") - F.col("last_word"), *detail_columns)
    )
    overlaps_by_doc = (
        find_benchmark_overlaps(documents, benchmark, seeds)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), longest_overlap.alias("widest"))
    )
    return summary_join(
        documents.select("doc_id"), overlaps_by_doc, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(F.col("widest")[name].alias(name) for name in detail_columns),
    )


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of ``doc_id`` and ``item_id``.

    ``first_word`` and ``last_word`` are the zero-based, inclusive bounds of the document's matching
    words, and ``substitutions`` is the number of mismatches in the best window. Null texts never
    match, and duplicate rows in either input do not affect the result.

    The documents are scanned once and never shuffled. Only positions that pass a Bloom filter of
    the benchmark hashes are retained, each with the context words needed for verification.
    """
    item_seeds = _compute_seed_hashes(benchmark, "item_id", seeds).where(
        F.col("n_words") >= seeds.min_item_words
    )
    passages = materialize(
        item_seeds.select(
            "item_id",
            "seed",
            _context_words(seeds).alias("item_words"),
            F.least("n_words", F.lit(seeds.window)).alias("comparable"),
        ).withColumn("passage", F.xxhash64("seed", "item_words", "comparable"))
    )
    candidates = _apply_bloom_filter(
        _compute_seed_hashes(documents, "doc_id", seeds), passages
    )
    candidates = materialize(
        candidates.select(
            "doc_id", "place", "seed", _context_words(seeds).alias("doc_words")
        )
    )
    hits = lookup_join(
        candidates, materialise(passages.drop("item_id").distinct()), ["seed"]
    )
    verified = materialize(_merge_overlaps(_verify_hits(hits, seeds), "passage"))
    passage_items = passages.select("passage", "item_id").distinct()
    return _merge_overlaps(
        summary_join(verified, passage_items, ["passage"]), "item_id"
    )


def _compute_seed_hashes(
    texts: DataFrame, id_column: str, seeds: SpacedSeeds
) -> DataFrame:
    """Return the ``seed`` hash and nearby ``words`` for each text, position (``place``) and mask.

    Texts are first split into overlapping chunks so that no row carries an entire long text.
    """

    def build_chunk(start: Column) -> Column:
        offset = F.greatest(start - seeds.reach, F.lit(0))
        chunk_words = F.slice(
            "words", offset + 1, seeds.reach + _CHUNK_WORDS + seeds.window
        )
        return F.struct(
            start.alias("start"), offset.alias("skipped"), chunk_words.alias("words")
        )

    words = F.array_remove(F.split(F.lower("text"), SEPARATORS), "")
    last_position = F.col("n_words") - seeds.shortest
    chunk_starts = F.when(
        last_position >= 0, F.sequence(F.lit(0), last_position, F.lit(_CHUNK_WORDS))
    )
    positions = F.sequence(
        "start", F.least(F.col("start") + _CHUNK_WORDS - 1, last_position)
    )
    hashes = [
        F.xxhash64(
            F.lit(mask_index),
            *(_word_at(position) for position in _hashed_positions(mask)),
        )
        for mask_index, mask in enumerate(seeds.masks)
    ]
    return (
        texts.select(
            id_column, F.transform(words, lambda word: F.xxhash64(word)).alias("words")
        )
        .withColumn("n_words", F.size("words"))
        .select(id_column, "n_words", F.inline(F.transform(chunk_starts, build_chunk)))
        .withColumn("place", F.explode(positions))
        .withColumn("seed", F.explode(F.array(*hashes)))
    )


def _word_at(offset: int) -> Column:
    return F.get("words", F.col("place") - F.col("skipped") + offset)


def _context_words(seeds: SpacedSeeds) -> Column:
    """Return the words of all windows around a position, null-padded at the text boundaries."""
    return F.array(*(_word_at(offset) for offset in range(-seeds.reach, seeds.window)))


def _apply_bloom_filter(doc_seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep rows whose seed may be in the benchmark, using a bounded-size blocked Bloom filter."""
    filter_row = F.pmod(F.shiftright("seed", 18), F.lit(BLOOM_FILTER_ROWS)).alias(
        "filter_row"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = passages.groupBy(filter_row).agg(F.bit_or(bitmask).alias("known"))
    return (
        doc_seeds.select("*", filter_row)
        .join(F.broadcast(bloom_filter), "filter_row")
        .where(F.col("known").bitwiseAND(bitmask) == bitmask)
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row for each window around a seed hit that has enough matching words."""
    matches = F.zip_with(
        "doc_words", "item_words", lambda doc_word, item_word: doc_word == item_word
    )
    match_positions = F.array_compact(
        F.transform(matches, lambda is_match, i: F.when(is_match, i))
    )
    start = F.col("start")
    context_start = F.col("place") - seeds.reach
    window_matches = F.filter(
        "agreeing", lambda i: i.between(start, start + seeds.window - 1)
    )
    min_matches = F.least("comparable", F.lit(seeds.window - seeds.substitutions))
    return (
        hits.withColumn("agreeing", match_positions)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(seeds.reach))))
        .withColumn("inside", window_matches)
        .where(F.size("inside") >= min_matches)
        .select(
            "doc_id",
            "passage",
            (context_start + F.array_min("inside")).alias("first_word"),
            (context_start + F.array_max("inside")).alias("last_word"),
            (F.col("comparable") - F.size("inside")).alias("substitutions"),
        )
    )


def _merge_overlaps(overlaps: DataFrame, benchmark_key: str) -> DataFrame:
    return overlaps.groupBy("doc_id", benchmark_key).agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.min("substitutions").alias("substitutions"),
    )
