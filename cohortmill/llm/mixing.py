"""Mix sources to target weights, in blocks of a fixed number of words.

1. Each source's documents are concatenated in a pseudorandom order and split into blocks.
2. Each output shard samples the number of slots allocated to each source.
3. A source's slots are numbered across shards and mapped to block indices by a permutation that is
   specific to the source and epoch.
4. Slots and blocks are joined on source and block index.

Everything is built from DataFrame functions, and all randomness comes from seeded hashes. The mix
is therefore deterministic, regardless of input partitioning. Planning uses only word counts; call
:func:`block_texts` or :func:`sampled_documents` to retrieve the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.operators.joins import lookup_join
from cohortmill.operators.ordered import group_sum, running_sum, add_window_measures
from cohortmill.operators.sizing import SizedTable, materialise
from cohortmill.session import get_parallelism
from cohortmill.sources.workspace import materialize

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

WeightFunction = Callable[[Column, Column], Column]

_SHUFFLE_STEPS = 48
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    ``documents`` has ``doc_id``, ``content`` (a hash of the row), ``source``, ``size``,
    ``source_size`` and ``target``. ``spans`` has one row per document span in a sampled block:
    ``shard``, ``slot``, ``place`` (the offset in the block), ``epoch``, ``doc_id``, ``content``,
    ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    spans: DataFrame


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to the sources in name order."""
    cycle = [float(weight) for weight in weights]
    return lambda _, rank: F.get(F.lit(cycle), (rank % len(weights)).cast("int"))


def mix_sources(
    documents: DataFrame,
    weigh: WeightFunction,
    budget: float = 1.5,
    max_epochs: float = 2,
    block_words: int = 1024,
    shard_blocks: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose size is ``budget`` times the total word count of the documents.

    ``weigh(source, rank)`` returns a source's weight; ranks are zero-based in code point order,
    with the null source last. Sources without a positive weight are excluded. Each source is capped
    at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. Each source
    meets its target to the nearest word. All blocks are full, except the last of an epoch and the
    one that reaches the target.

    Null and empty texts have size 0 and are never sampled. Rows are deduplicated on id, source and
    text, and rows with a null id are ignored.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = materialize(
        documents.where(F.col("doc_id").isNotNull())
        .select("doc_id", _content_hash(), "source", word_count.alias("size"))
        .distinct()
    )
    sources = _with_quotas(
        _compute_targets(doc_sizes, weigh, budget, max_epochs), block_words
    )
    source_docs = lookup_join(doc_sizes, sources, ["source"], nulls_match=True)
    slots = _slots(
        _shard_counts(sources, shard_blocks, seed), sources, block_words, seed
    )

    block_start = F.col("block") * block_words
    span_start = F.greatest("offset", block_start)
    span_end = F.least(F.col("offset") + F.col("size"), block_start + F.col("wanted"))
    spans = (
        slots.join(_pack_blocks(source_docs, block_words, seed), ["rank", "block"])
        .where(span_end > span_start)
        .select(
            "shard",
            "slot",
            (span_start - block_start).alias("place"),
            "epoch",
            "doc_id",
            "content",
            (span_start - F.col("offset")).cast("int").alias("first_word"),
            (span_end - span_start).cast("int").alias("n_words"),
        )
    )
    doc_metadata = source_docs.select(
        "doc_id", "content", "source", "size", "source_size", "target"
    )
    return MixPlan(doc_metadata, spans)


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Return every document with its sampled word count as ``taken``, including repeats."""
    word_counts = mix.spans.groupBy("doc_id", "content").agg(
        F.sum("n_words").alias("taken")
    )
    return mix.documents.join(word_counts, ["doc_id", "content"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
    )


def block_texts(mix: MixPlan, documents: DataFrame) -> DataFrame:
    """Return the block's ``pieces`` (``doc_id`` and ``text``) for each ``shard`` and ``slot``."""
    span = F.struct("shard", "slot", "place", "first_word", "n_words")
    doc_spans = mix.spans.groupBy("doc_id", "content").agg(
        F.collect_list(span).alias("spans")
    )
    piece = F.struct("spans.place", "doc_id", "text")
    pieces = F.transform(
        F.array_sort(F.collect_list(piece)), lambda p: p.dropFields("place")
    )
    return (
        _rows_by_content(documents.select("doc_id", "source", "text"))
        .join(doc_spans, ["doc_id", "content"])
        .select(
            "doc_id",
            "spans",
            _excerpts(F.col("row.text"), F.col("spans")).alias("text"),
        )
        .select("doc_id", F.inline(F.arrays_zip("spans", "text")))
        .groupBy("spans.shard", "spans.slot")
        .agg(pieces.alias("pieces"))
    )


def sampled_documents(mix: MixPlan, documents: DataFrame) -> DataFrame:
    """Return the rows of ``documents``, once for each epoch in which they are sampled.

    If an epoch samples only part of a document, the text is trimmed to the sampled words.
    """
    spans = F.array_sort(F.collect_list(F.struct("first_word", "n_words")))
    epoch_spans = (
        mix.spans.join(mix.documents, ["doc_id", "content"])
        .groupBy("doc_id", "content", "epoch")
        .agg(spans.alias("spans"), (F.sum("n_words") == F.max("size")).alias("whole"))
    )
    text = F.col("row.text")
    text = F.when(F.col("whole"), text).otherwise(
        F.array_join(_excerpts(text, F.col("spans")), "")
    )
    return (
        _rows_by_content(documents)
        .join(epoch_spans, ["doc_id", "content"])
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1``, seeded by ``key``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), exact for every size.
    """

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - value, size)
        should_swap = F.xxhash64(key, step, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_STEPS)), index.cast("long"), swap_or_not
    )


def _compute_targets(
    doc_sizes: DataFrame, weigh: WeightFunction, budget: float, max_epochs: float
) -> DataFrame:
    """Compute ``rank``, ``source_size`` and ``target`` per source, for any number of sources.

    A target is the weight times a shared scale factor, capped at the source's limit. With sources
    ordered by when they reach their limit, assuming that the first k are capped never overestimates
    the factor, and is exact for the correct k. The factor is therefore the maximum over all k.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns({"mix": F.lit(0), "unnamed": F.isnull("source")})
    ranked = add_window_measures(
        sources,
        ["mix"],
        ["unnamed", "source"],
        rank=running_sum(F.lit(1)),
        all_words=group_sum(F.col("source_size")),
    ).withColumn("rank", F.col("rank") - 1)

    weight = F.col("weight")
    limit = F.col("source_size") * float(max_epochs)
    weighted = ranked.withColumn(
        "weight",
        F.greatest(weigh(F.col("source"), F.col("rank")).cast("double"), F.lit(0.0)),
    )
    running_totals = add_window_measures(
        weighted.withColumn("full_at", F.try_divide(limit, weight)),
        ["mix"],
        ["full_at", "rank"],
        limits_so_far=running_sum(F.when(weight > 0, limit)),
        weight_so_far=running_sum(weight),
        all_weight=group_sum(weight),
    )
    words_left = F.col("all_words") * budget - F.col("limits_so_far") + limit
    weight_left = F.col("all_weight") - F.col("weight_so_far") + weight
    scale = (
        running_totals.agg(F.max(F.try_divide(words_left, weight_left))).first()[0]
        or 0.0
    )
    target = F.least(weight * scale, limit)
    return running_totals.select(
        "mix", "source", "rank", "source_size", target.alias("target")
    )


def _with_quotas(targets: DataFrame, block_words: int) -> SizedTable:
    """Add each source's word ``quota`` and the number of block ``draws`` needed to meet it."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("long")
    n_blocks = _ceil_div(size, block_words)
    draws = _int_div(quota, size) * n_blocks + _ceil_div(quota % size, block_words)
    quotas = targets.withColumns({"quota": quota, "n_blocks": n_blocks, "draws": draws})
    return materialise(
        add_window_measures(
            quotas,
            ["mix"],
            ["rank"],
            draws_so_far=running_sum(F.col("draws")),
            all_draws=group_sum(F.col("draws")),
        )
    )


def _shard_counts(sources: SizedTable, shard_blocks: int, seed: int) -> DataFrame:
    """Count the slots allocated to each source ``rank`` in each ``shard``.

    The counts are multinomial with the sources' shares as probabilities, conditioned on each
    source's total being its quota. Unconstrained totals would miss small targets and exceed the
    epoch limit. The conditional distribution is sampled exactly, by randomly permuting all the
    sources' draws across the slots.
    """
    start = F.col("draws_so_far") - F.col("draws")
    end = F.col("draws_so_far")
    last_in_batch = F.least(F.col("batch") + _BATCH_ROWS, end) - 1
    slot = permute_index(F.col("ticket"), F.col("all_draws"), F.lit(seed))
    return materialize(
        sources.df.where("draws > 0")
        .withColumn("batch", F.explode(F.sequence(start, end - 1, F.lit(_BATCH_ROWS))))
        .repartition(get_parallelism(sources.df.sparkSession), "batch")
        .withColumn("ticket", F.explode(F.sequence("batch", last_in_batch)))
        .groupBy("rank", _int_div(slot, shard_blocks).alias("shard"))
        .count()
    )


def _slots(
    counts: DataFrame, sources: SizedTable, block_words: int, seed: int
) -> DataFrame:
    """Assign each ``shard`` and ``slot`` an ``epoch``, a ``block`` and a ``wanted`` word count."""
    quotas = sources.select("rank", "source_size", "quota", "n_blocks")
    counts = lookup_join(counts, quotas, ["rank"])
    counts = _with_offsets(
        counts, "count", _int_div(F.col("shard"), _BATCH_ROWS), ["shard"]
    )
    draws = F.sequence("offset", F.col("offset") + F.col("count") - 1)
    epoch = _int_div(F.col("draw"), F.col("n_blocks"))
    index = F.col("draw") % F.col("n_blocks")
    full_blocks = _int_div(F.col("source_size"), block_words)
    permuted_index = permute_index(
        index, full_blocks, F.xxhash64(F.lit(seed), "rank", epoch)
    )
    words_sampled = epoch * F.col("source_size") + index * block_words
    window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "draw", "rank"), "rank"
    )
    return counts.withColumn("draw", F.explode(draws)).select(
        "shard",
        (F.row_number().over(window) - 1).alias("slot"),
        "rank",
        epoch.alias("epoch"),
        F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
        F.least(F.col("quota") - words_sampled, F.lit(block_words)).alias("wanted"),
    )


def _pack_blocks(source_docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per document and ``block`` it overlaps, with its ``offset`` in the source."""
    bucket_bits = (4 * get_parallelism(source_docs.sparkSession)).bit_length()
    sort_key = F.xxhash64(F.lit(seed), "content").alias("lot")
    doc_offsets = _with_offsets(
        source_docs.where("size > 0").select(
            "rank", "doc_id", "content", "size", sort_key
        ),
        "size",
        F.shiftright("lot", 64 - bucket_bits),
        ["lot", "doc_id"],
    )
    first_word = F.col("offset")
    last_word = F.col("offset") + F.col("size") - 1
    blocks = F.sequence(
        _int_div(first_word, block_words), _int_div(last_word, block_words)
    )
    return doc_offsets.withColumn("block", F.explode(blocks))


def _with_offsets(
    df: DataFrame, length_col: str, bucket: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``offset``, the sum of ``length_col`` over the preceding rows of the same source.

    ``bucket`` must be non-decreasing in ``order_cols``. It distributes each source over many tasks.
    """

    def sum_preceding(keys: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(length_col).over(window) - F.col(length_col)

    df = df.withColumn("bucket", bucket)
    bucket_offsets = (
        df.groupBy("rank", "bucket")
        .agg(F.sum(length_col).alias(length_col))
        .select("rank", "bucket", sum_preceding(["rank"], ["bucket"]).alias("offset"))
    )
    return df.join(bucket_offsets, ["rank", "bucket"]).withColumn(
        "offset", F.col("offset") + sum_preceding(["rank", "bucket"], order_cols)
    )


def _content_hash() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text").alias("content")


def _rows_by_content(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``content``, keeping the full record in a ``row`` struct."""
    rows = documents.select("doc_id", _content_hash(), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "content").orderBy(tiebreaker)
    )
    return rows.withColumn("copy_no", row_number).where("copy_no = 1").drop("copy_no")


def _excerpts(text: Column, spans: Column) -> Column:
    """Extract the text of each span, preserving whitespace. The text is split only once."""

    def slice_spans(words: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.array_join(
                F.slice(words, span.first_word + 1, span.n_words), ""
            ),
        )

    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(f"{WORD}{SPACE}*"), 0)), slice_spans
    )[0]


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _int_div(dividend + divisor - 1, divisor)
