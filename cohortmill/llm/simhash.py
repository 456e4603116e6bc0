"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming distance search."""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortmill.functions.constants import constant_array
from cohortmill.llm.components import connected_components
from cohortmill.llm.tasks import Batches, map_batches, use_small_arrow_batches
from cohortmill.operators.joins import lookup_join, summary_join
from cohortmill.sources.workspace import materialize

HASH_SEED = 42
BITS = 64
MAX_DISTANCE = 6

_SHINGLE_BATCH_SIZE = 50_000


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest ``doc_id``. Texts that are null or have no
    words get fingerprint zero. Rows with the same id belong to the same component. Rows with a
    null id add no edges and get a null ``component_id``.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the search.
    """
    with use_small_arrow_batches(documents.sparkSession):
        fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    nodes = materialize(
        fingerprints.where(F.col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last_id"))
    )
    duplicate_ids = (
        fingerprints.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    same_id_rows = summary_join(
        fingerprints, duplicate_ids, ["doc_id"], "left_semi"
    ).distinct()
    edges = link_similar_fingerprints(nodes, max_distance).union(
        same_id_rows.join(nodes, "fingerprint").select("doc_id", "node")
    )
    duplicate_components = (
        lookup_join(nodes, connected_components(edges), ["node"], "left")
        .withColumn("component_id", F.coalesce("component_id", "node"))
        .where(F.col("component_id") < F.col("last_id"))
        .select("fingerprint", "component_id")
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    return summary_join(
        fingerprints, duplicate_components, ["fingerprint"], "left"
    ).select("doc_id", "fingerprint", component_id.alias("component_id"))


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Text is
    lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            hashes = [
                _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
            ]
            yield batch.select(["doc_id"]).append_column(
                "fingerprint", pa.array(hashes, pa.int64())
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts, fingerprint_batches, "doc_id long, fingerprint long")


def link_similar_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return ``node`` id edges that connect all distinct fingerprints within ``max_distance``.

    Each fingerprint is exploded into all variants within half the Hamming distance, rounded up.
    Two similar fingerprints share a variant midway between them, and both are within
    ``max_distance`` of the fingerprint nearest to that variant. Linking only to the nearest one
    gives the same components as linking all pairs. The number of fingerprints per variant is
    bounded by the number of variants per fingerprint: 65 for a distance of 2, and 2,081 for 3 or 4.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    flip_masks = constant_array(_bit_flip_masks((max_distance + 1) // 2), "bigint")
    variants = nodes.select(
        "node", "fingerprint", F.explode(flip_masks).alias("flip")
    ).select(
        "node", "flip", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    nearest = F.min(F.struct(F.bit_count("flip"), "node", "flip"))
    distance = F.bit_count(F.col("flip").bitwiseXOR(F.col("nearest.flip")))
    return (
        variants.withColumn("nearest", nearest.over(Window.partitionBy("variant")))
        .where(distance.between(1, max_distance))
        .select("node", F.col("nearest.node").alias("other"))
        .distinct()
    )


def _bit_flip_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` bits set."""
    bits = [1 << position for position in range(BITS - 1)] + [-(1 << (BITS - 1))]
    return [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        n_ones = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * n_ones.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "little", signed=True)
