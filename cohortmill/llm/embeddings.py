"""Detect near-duplicate vectors by cosine similarity, using a product quantization index.

Each vector probes enough inverted lists to guarantee that no similar pair is missed. Distance
table lookups on the members' codes prune pairs that are too far apart even allowing for
quantization error, and the remaining candidates are verified by exact cosine similarity. The index
therefore affects only the running time, never the result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.components import connected_components
from cohortmill.llm.quantiser import TOLERANCE, SUBSPACE_WIDTH, Quantiser
from cohortmill.llm.tasks import Batches, map_batches, map_groups, lengths_to_offsets
from cohortmill.operators.joins import lookup_join, summary_join
from cohortmill.operators.sizing import materialise
from cohortmill.sources.workspace import materialize

_LIST_KEY_COLUMNS = ["label", "width", "list_no"]
_SAMPLE_ROWS_PER_LIST = 16
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class IndexLimits:
    """Size limits for the index.

    The index is fitted on at most ``sample_rows`` vectors, using their first ``max_width``
    dimensions. ``list_rows`` is the target inverted list size for the most frequent label. Each
    task compares about ``tile_rows`` list members with as many queries, regardless of list skew.
    """

    sample_rows: int = 32_768
    max_width: int = 1024
    list_rows: int = 512
    tile_rows: int = 1024


def flag_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.98, limits: IndexLimits = IndexLimits()
) -> DataFrame:
    """Return each input row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors with the same ``label`` and dimension are linked if their double-precision cosine
    similarity is at least ``min_cosine``. Each component is identified by its smallest id, which is
    the one kept. A row gets no links if its label is null or its ``embedding`` is null, zero, or
    has a null or non-finite element. Duplicate rows count as one vector, different vectors with the
    same id share their links, and rows with a null id have no component.

    Identical vectors are searched only once. Matching pairs are never shuffled: each task emits
    only a link count per vector and enough edges to preserve connectivity.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and below 1")
    vectors = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    unique_vectors = materialize(
        vectors.where(
            F.col("vec_id").isNotNull()
            & F.col("label").isNotNull()
            & _is_finite_nonzero_vector()
        )
        .distinct()
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("width", F.size("embedding"))
    )
    link_summaries = materialize(_search_neighbors(unique_vectors, min_cosine, limits))
    neighbor_counts = link_summaries.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    components = connected_components(link_summaries.select("node", "root"))

    vector_nodes = materialize(
        summary_join(
            vectors, unique_vectors.where("copies > 1"), ["label", "embedding"], "left"
        ).select(
            "vec_id",
            F.when(F.col("vec_id").isNotNull(), F.coalesce("node", "vec_id")).alias(
                "node"
            ),
            F.when(F.col("vec_id").isNotNull(), F.col("copies") - 1).alias("twins"),
        )
    )
    link_counts = summary_join(vector_nodes, neighbor_counts, ["node"], "left").fillna(
        0, ["twins", "partners"]
    )
    component_id = F.coalesce("component_id", "node")
    return lookup_join(
        link_counts, components, ["node"], "left", keys_from=vector_nodes
    ).select(
        "vec_id",
        (F.col("twins") + F.col("partners")).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _is_finite_nonzero_vector() -> Column:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists("embedding", lambda x: x != 0)


def _search_neighbors(
    vectors: DataFrame, min_cosine: float, limits: IndexLimits
) -> DataFrame:
    """Return each linked ``node`` with its neighbor count (``partners``) and ``root``, per tile."""
    quantiser = vectors.sparkSession.sparkContext.broadcast(
        _fit_quantiser(vectors, limits)
    )
    radius = math.sqrt(2 - 2 * min_cosine)

    def search_tile(tile: pa.Table) -> pa.Table:
        members = tile.filter(tile["is_member"])
        queries = tile.filter(pc.invert(tile["is_member"]))
        member_idx, query_idx = _find_similar_pairs(
            members, queries, quantiser.value, min_cosine
        )
        combined = pa.concat_tables([members, queries])
        nodes = combined["node"].to_numpy()
        copy_counts = combined["copies"].to_numpy()
        return _summarize_links(
            nodes, copy_counts, member_idx, len(members) + query_idx
        )

    tiles = _build_tiles(_build_index(vectors, quantiser, radius), limits.tile_rows)
    tile_keys = [*_LIST_KEY_COLUMNS, "member_slice", "query_slice"]
    return map_groups(
        tiles, tile_keys, search_tile, "node long, partners long, root long"
    )


def _fit_quantiser(vectors: DataFrame, limits: IndexLimits) -> Quantiser:
    group_counts = vectors.groupBy("label", "width").count()
    total_rows, largest_group = group_counts.agg(
        F.sum("count"), F.max(F.struct("count", "width"))
    ).first()
    if not total_rows:
        return Quantiser.fit(np.zeros((1, SUBSPACE_WIDTH)), 1)
    width = SUBSPACE_WIDTH * math.ceil(
        min(largest_group["width"], limits.max_width) / SUBSPACE_WIDTH
    )
    sample_key = F.xxhash64("node") / 2.0**64 + 0.5
    oversampled = vectors.where(sample_key <= 1.1 * limits.sample_rows / total_rows)
    sample = oversampled.orderBy(sample_key).limit(limits.sample_rows)
    points = _normalize_and_resize(
        sample.select("embedding").toArrow()["embedding"].combine_chunks(), width
    )
    target_lists = math.ceil(largest_group["count"] / limits.list_rows)
    n_lists = max(min(target_lists, len(points) // _SAMPLE_ROWS_PER_LIST), 1)
    return Quantiser.fit(points if len(points) else np.zeros((1, width)), n_lists)


def _build_index(vectors: DataFrame, quantiser: Broadcast, radius: float) -> DataFrame:
    """Add each vector's list (``home``), ``code``, quantization ``error`` and ``probes``."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                chunk = batch.slice(start, _BATCH_ROWS)
                points = _normalize_and_resize(
                    chunk["embedding"], quantiser.value.width
                )
                assigned_lists, codes, errors = quantiser.value.encode(points)
                probe_mask = quantiser.value.probes(points, assigned_lists, radius)
                offsets = lengths_to_offsets(probe_mask.sum(axis=1)).astype(np.int32)
                index_columns = {
                    "home": assigned_lists,
                    "code": [code.tobytes() for code in codes],
                    "error": errors,
                    "probes": pa.ListArray.from_arrays(
                        offsets, np.nonzero(probe_mask)[1].copy()
                    ),
                }
                yield pa.record_batch(
                    dict(zip(chunk.column_names, chunk.columns)) | index_columns
                )

    index_schema = "home long, code binary, error double, probes array<long>"
    return materialize(
        map_batches(
            vectors, encode_batches, f"{vectors.schema.toDDL()}, {index_schema}"
        )
    )


def _build_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each list's members and queries into slices, with one tile per slice pair."""
    probes = index.withColumn("list_no", F.explode("probes"))
    is_member = F.col("list_no") == F.col("home")
    slice_counts = probes.groupBy(*_LIST_KEY_COLUMNS).agg(
        F.ceil(F.count_if(is_member) / tile_rows).alias("member_slices"),
        F.ceil(F.count("*") / tile_rows).alias("query_slices"),
        (F.count("*") > 1).alias("has_pairs"),
    )
    probes = lookup_join(
        probes,
        materialise(slice_counts.where("has_pairs AND member_slices > 0")),
        _LIST_KEY_COLUMNS,
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        other_slices = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)
        )
        return df.select(
            "*",
            F.lit(side == "member").alias("is_member"),
            F.pmod(F.xxhash64(F.lit(side), "node"), f"{side}_slices").alias(
                f"{side}_slice"
            ),
            other_slices.alias(f"{other_side}_slice"),
        )

    members = assign_tiles(probes.where(is_member), "member", "query")
    return members.unionByName(assign_tiles(probes, "query", "member"))


def _find_similar_pairs(
    members: pa.Table, queries: pa.Table, quantiser: Quantiser, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member and query row indices of the similar pairs owned by this tile."""
    if not len(members) or not len(queries):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    list_no = members["list_no"][0].as_py()
    width = members["width"][0].as_py()
    codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(
        len(members), -1
    )
    points = _normalize_and_resize(
        queries["embedding"].combine_chunks(), quantiser.width
    )
    radii = math.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy()
    candidates = (
        quantiser.table_distances(points, list_no, codes)
        <= (radii**2 + TOLERANCE)[:, None]
    )
    candidates &= _pair_ownership_mask(members, queries, len(quantiser.centres))

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    member_vectors, query_vectors = (
        _normalize_and_resize(table["embedding"].take(indices).combine_chunks(), width)
        for table, indices in ((members, rows), (queries, columns))
    )
    member_idx, query_idx = np.nonzero(
        candidates[np.ix_(rows, columns)]
        & (member_vectors @ query_vectors.T >= min_cosine)
    )
    return rows[member_idx], columns[query_idx]


def _pair_ownership_mask(
    members: pa.Table, queries: pa.Table, n_lists: int
) -> np.ndarray:
    """Return a mask of the pairs owned by this tile.

    A pair found in both directions is counted only where the member has the smaller node id.
    """
    probes = members["probes"].combine_chunks()
    probe_mask = np.zeros((len(members), n_lists), bool)
    probe_mask[
        pc.list_parent_indices(probes).to_numpy(), probes.flatten().to_numpy()
    ] = True
    is_mutual = probe_mask[:, queries["home"].to_numpy()]
    return ~is_mutual | (
        members["node"].to_numpy()[:, None] < queries["node"].to_numpy()
    )


def _summarize_links(
    nodes: np.ndarray, copy_counts: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Reduce the links between rows ``src`` and ``dst`` to a count and root per linked node."""
    ids, node_idx = np.unique(nodes, return_inverse=True)
    degrees = np.bincount(node_idx[src], copy_counts[dst], len(ids)) + np.bincount(
        node_idx[dst], copy_counts[src], len(ids)
    )
    root = np.arange(len(ids))
    src = node_idx[src]
    dst = node_idx[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    summary = pa.table(
        {"node": ids, "partners": degrees.astype(np.int64), "root": ids[root]}
    )
    return summary.filter(degrees > 0)


def _normalize_and_resize(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize, then truncate or zero-pad to ``width``. Resizing never increases distances."""
    points = np.zeros((len(vectors), width))
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        mask = lengths == length
        matrix = (
            vectors.filter(mask)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        points[mask, :length] = matrix[:, :width]
    return points
