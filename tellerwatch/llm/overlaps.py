"""Verify near duplicates by exact Jaccard similarity of shingle sets, in tiles of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.arrays import lengths_to_offsets, get_row_indices, combine_chunks
from tellerwatch.llm.minmax import SimilaritySettings, compute_shingle_sets
from tellerwatch.llm.tasks import apply_in_slices
from tellerwatch.operators.membership import bloom_semi_join
from tellerwatch.operators.skew import join_skewed
from tellerwatch.sources.folders import ScratchSpace

# Approximate number of shingles on each side of a tile. A fixed overhead is added per document,
# which also bounds the number of documents.
BLOCK_SHINGLES = 1 << 16
_SHINGLES_PER_DOCUMENT = 256
_COLUMN_BATCH_SIZE = 2048

# Above this many grid rows, replicating texts across tiles costs more than counting the shingles.
_LARGE_POOL_GRID_ROWS = 4

_TILES_EXPR = """explode(array_union(
    transform(sequence(0, rows - 1), row -> array(row, pmod(xxhash64(doc_id), columns))),
    if(is_probe,
       transform(sequence(0, columns - 1), column -> array(pmod(xxhash64(doc_id), rows), column)),
       array())
)) AS tile"""


def confirm_links(
    members: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
    block_shingles: int,
) -> DataFrame:
    """Compare the probes of each pool with all of its members.

    Each pool is split into a grid of probe blocks by member blocks to spread large pools across
    tasks. Each tile emits a spanning forest of its links instead of every matching pair.

    Args:
        members: ``pool``, ``doc_id``, ``n_shingles``, ``is_probe``, and the ``label`` that
            identifies the document in the result.
        texts: ``doc_id`` and ``text``. Text is cheaper to shuffle than its shingles.

    Returns:
        Links from ``label`` to ``root``, which is the label of a probe.
    """

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_probe", "descending")])
        shingle_sets = compute_shingle_sets(combine_chunks(tile["text"]), settings)
        probe_count = int(tile["is_probe"].to_numpy().sum())
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        intersections = count_intersections(
            np.concatenate(shingle_sets), lengths_to_offsets(sizes), probe_count
        )
        adjacency = 100 * intersections >= settings.percent * (
            sizes[:probe_count, None] + sizes - intersections
        )
        adjacency &= intersections > 0
        labels = tile["label"].to_numpy()
        roots = labels[_find_component_roots(adjacency)]
        return pa.table(
            {"label": labels[labels != roots], "root": roots[labels != roots]}
        )

    return (
        join_skewed(members, _compute_grid_sizes(members, block_shingles), ["pool"])
        .join(texts, "doc_id")
        .selectExpr("pool", "label", "is_probe", "text", _TILES_EXPR)
        .groupBy("pool", "tile")
        .applyInArrow(find_tile_links, "label bigint, root bigint")
    )


def prune_large_pools(
    members: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
    block_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Prune comparisons in large pools that cannot reach the similarity threshold.

    Pages from one template share buckets without being near duplicates, so their grid would grow
    quadratically. A shingle exclusive to one text is in none of that text's intersections and all
    of its unions, so counting the shingles once gives an upper bound on its Jaccard similarity.

    A member is dropped if that bound rules out every match. Low-overlap members, whose bounds only
    rule out matching each other, are kept but do not need to be probes.
    """
    large_pools = (
        _compute_grid_sizes(members, block_shingles)
        .filter(F.col("rows") > _LARGE_POOL_GRID_ROWS)
        .select("pool")
    )
    if large_pools.isEmpty():
        return members
    large_pool_members = scratch.store(
        join_skewed(members, large_pools, ["pool"], "left_semi")
    )
    exclusive_counts = _count_exclusive_shingles(
        bloom_semi_join(texts, large_pool_members, ["doc_id"]), settings
    )
    member_stats = scratch.store(large_pool_members.join(exclusive_counts, "doc_id"))
    shingle_count = F.col("n_shingles")
    threshold_pct = settings.percent
    shared_count = shingle_count - F.col("own")
    is_low_overlap = (
        100 + threshold_pct
    ) * shared_count < 2 * threshold_pct * shingle_count
    pool_stats = member_stats.groupBy("pool").agg(
        F.min("own").alias("fewest"),
        (F.count_if(~is_low_overlap) < F.count_if("is_probe")).alias("pays"),
    )
    candidates = (
        join_skewed(member_stats, pool_stats, ["pool"])
        .filter(100 * shared_count >= threshold_pct * (shingle_count + F.col("fewest")))
        .withColumn(
            "is_probe",
            F.when(F.col("pays"), ~is_low_overlap).otherwise(F.col("is_probe")),
        )
        .select(members.columns)
    )
    return scratch.store(
        join_skewed(members, large_pools, ["pool"], "left_anti").unionByName(candidates)
    )


def _compute_grid_sizes(members: DataFrame, block_shingles: int) -> DataFrame:
    """Count the probe blocks (``rows``) and member blocks (``columns``) for each ``pool``."""
    block_fraction = F.least(
        (F.col("n_shingles") + _SHINGLES_PER_DOCUMENT) / block_shingles, F.lit(1)
    )
    return members.groupBy("pool").agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), block_fraction))).alias("rows"),
        F.ceil(F.sum(block_fraction)).alias("columns"),
    )


def _count_exclusive_shingles(
    texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Count the shingles exclusive to each text as ``own``, taking the minimum per ``doc_id``."""

    def compute_shingle_arrays(chunk: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(chunk, settings)
        return pa.array(
            [shingle_set.view(np.int64) for shingle_set in shingle_sets],
            pa.list_(pa.int64()),
        )

    keyed_texts = texts.withColumn("owner", F.xxhash64("doc_id", "text"))
    shingles = apply_in_slices(
        texts.sparkSession, compute_shingle_arrays, F.col("text"), "array<bigint>"
    )
    exclusive_counts = (
        keyed_texts.select("owner", shingles.alias("shingles"))
        .select("owner", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .filter("owner = last")
        .groupBy("owner")
        .count()
    )
    return (
        keyed_texts.join(exclusive_counts, "owner", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("count", F.lit(0))).alias("own"))
    )


def count_intersections(
    shingles: np.ndarray, offsets: np.ndarray, probe_count: int
) -> np.ndarray:
    """Count the shingles that each of the first ``probe_count`` sets shares with every other set.

    Computed as a product of incidence matrices over the shingles a probe shares with another set.
    """
    _, columns, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = np.zeros(len(doc_frequencies), bool)
    is_shared[columns[: offsets[probe_count]]] = True
    is_shared &= doc_frequencies > 1
    entry_mask = is_shared[columns]
    rows = get_row_indices(offsets)[entry_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[entry_mask]]
    column_count = int(is_shared.sum())
    intersections = np.zeros((probe_count, len(offsets) - 1), np.int64)
    for start in range(0, column_count, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(offsets) - 1, min(_COLUMN_BATCH_SIZE, column_count - start)),
            np.float32,
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence[:probe_count] @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component.

    ``adjacency`` has a row per probe and a column per node, with the probes ordered first.
    """
    node_count = adjacency.shape[1]
    adjacency = adjacency | np.eye(*adjacency.shape, dtype=bool)
    roots = np.arange(node_count)
    while True:
        probe_roots = np.where(adjacency, roots, node_count).min(axis=1)
        propagated_roots = np.where(adjacency, probe_roots[:, None], node_count).min(
            axis=0, initial=node_count
        )
        updated_roots = np.minimum(roots, propagated_roots)
        if np.array_equal(updated_roots, roots):
            return roots
        roots = updated_roots[updated_roots]
