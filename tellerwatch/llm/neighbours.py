"""Approximate nearest neighbour search by Euclidean distance, using multiprobe p-stable LSH.

Buckets are hash-partitioned into cells. In each table, a point is routed to its bucket's cell and
a query to the cells of the buckets it probes. Exact distances to the points in those buckets are
computed there, and only the top candidates are merged. Large cells are split into a grid of point
blocks by query blocks, so identical vectors do not skew a single task.

Tables are searched sequentially, so only one shuffled copy of the points is on disk at a time, and
later tables return only candidates within a query's current k-th nearest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.llm.arrays import (
    from_binary,
    get_row_indices,
    mark_run_starts,
    to_binary,
    combine_chunks,
)
from tellerwatch.llm.probing import HashTables
from tellerwatch.llm.reranking import find_nearest_candidates
from tellerwatch.llm.tasks import ship_library
from tellerwatch.llm.words import mix_hash64
from tellerwatch.operators.membership import bloom_semi_join
from tellerwatch.operators.skew import join_skewed, first_per_key
from tellerwatch.sources.folders import materialize

BLOCK_ROWS = 8192

_MAX_HASHES = 32
_ROW_BATCH_SIZE = 512
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for fitting an LSH index.

    Attributes:
        tables: Number of hash tables, each with a copy of every point. More probes can
            compensate for fewer tables.
        probes: Number of buckets probed per query in each table.
        width: Hash slot width, as a multiple of the distance from a point to its neighbours.
        recall: Target recall. Tables use as many hash functions as possible while meeting it.
        sample_rows: Number of rows searched exactly to estimate recall. Only these rows and
            their neighbours are collected to the driver.
    """

    tables: int = 6
    probes: int = 96
    width: float = 3.0
    recall: float = 0.98
    sample_rows: int = 200
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index holding the valid ``points``, their count (``size``) and the hash tables."""

    points: DataFrame
    size: int
    tables: HashTables
    block_rows: int = BLOCK_ROWS

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        k: int,
        settings: IndexSettings = IndexSettings(),
        block_rows: int = BLOCK_ROWS,
    ) -> VectorIndex:
        """Build an index from (``vec_id``, ``embedding``) rows, tuned for ``k`` neighbours.

        A row is dropped if its id is null, or if its vector is null, all zeros, contains a null
        or non-finite value, or is not of the most common length. Duplicate ids keep the smallest
        vector in sort order. Other columns are ignored, and empty input produces an empty index.
        """
        ship_library(vectors.sparkSession)
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimensions = (length_counts.orderBy(F.desc("count"), "length").first() or [1])[
            0
        ]
        points = materialize(_filter_by_dimension(vectors, dimensions))
        exact_index = cls(
            points, points.count(), HashTables.draw(dimensions, 1, 0, 1, 1), block_rows
        )
        if exact_index.size < 2:
            return exact_index

        sample = points.orderBy(F.xxhash64("vec_id", F.lit(settings.seed)))
        sample = materialize(sample.limit(settings.sample_rows))
        ground_truth = materialize(exact_index._measure_all(sample, k))
        tuning_ids = ground_truth.select("vec_id").union(sample.select("vec_id"))
        tuning_points = bloom_semi_join(points, tuning_ids, ["vec_id"])
        local_points = tuning_points.toArrow().sort_by("vec_id")
        pairs = ground_truth.toArrow()
        ids = local_points["vec_id"].to_numpy()
        matrix = _to_matrix(local_points["embedding"], dimensions)
        query_ids, query_indices = np.unique(
            pairs["query_id"].to_numpy(), return_inverse=True
        )
        queries = matrix[ids.searchsorted(query_ids)]
        neighbours = matrix[ids.searchsorted(pairs["vec_id"].to_numpy())]

        neighbour_radius = (
            np.quantile(pairs["score"].to_numpy(), 0.9) or np.abs(matrix).mean()
        )
        max_hash_tables = HashTables.draw(
            dimensions,
            settings.tables,
            _MAX_HASHES,
            settings.width * neighbour_radius,
            settings.probes,
            settings.seed,
        )
        tables = max_hash_tables.with_hashes(1)
        for candidate_tables in map(
            max_hash_tables.with_hashes, range(2, _MAX_HASHES + 1)
        ):
            if (
                candidate_tables.recall(queries, neighbours, query_indices)
                < settings.recall
            ):
                break
            tables = candidate_tables
        return cls(points, exact_index.size, tables, block_rows)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, distance ``score``.

        Queries use the same schema as `fit` and never match their own id. Ties are broken by
        smallest id. Queries with fewer than ``k`` candidates fall back to brute-force search.
        """
        queries = materialize(_filter_by_dimension(queries, self.dimensions))
        first_table, *remaining_tables = self.tables.one_by_one()
        top_k = materialize(
            _select_top_k(self._probe(first_table, _with_infinite_bound(queries), k), k)
        )
        for table in remaining_tables:
            kth_distances = top_k.filter(F.col("rank") == k).select("query_id", "score")
            bounded_queries = queries.join(
                kth_distances.toDF("vec_id", "bound"), "vec_id", "left"
            )
            candidates = self._probe(
                table, bounded_queries.fillna(math.inf, "bound"), k
            )
            top_k = materialize(
                _select_top_k(candidates.unionByName(top_k.drop("rank")), k)
            )
        complete_ids = top_k.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = materialize(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if incomplete_queries.isEmpty():
            return top_k
        return top_k.join(complete_ids, "query_id", "left_semi").union(
            self._measure_all(incomplete_queries, k)
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force `search`, comparing every query block with every point block."""
        return self._measure_all(_filter_by_dimension(queries, self.dimensions), k)

    def measure_recall(self, queries: DataFrame, k: int) -> float:
        """Return the fraction of true neighbours that `search` finds, or 1 if there are none."""
        join_keys = ["query_id", "vec_id"]
        ground_truth = self.exact_search(queries, k).select(join_keys)
        joined = ground_truth.join(self.search(queries, k), join_keys, "left")
        return joined.selectExpr("coalesce(avg(if(rank IS NULL, 0D, 1D)), 1D)").first()[
            0
        ]

    @property
    def dimensions(self) -> int:
        return self.tables.directions.shape[2]

    def _measure_all(self, queries: DataFrame, k: int) -> DataFrame:
        single_bucket_table = HashTables.draw(self.dimensions, 1, 0, 1, 1)
        return _select_top_k(
            self._probe(single_bucket_table, _with_infinite_bound(queries), k), k
        )

    def _probe(self, table: HashTables, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top candidates per tile, within its distance ``bound``."""
        cells = math.ceil(2 * self.size / self.block_rows) or 1
        dimensions = self.dimensions

        def assign_cells(vectors: DataFrame, is_query: bool) -> DataFrame:
            schema = f"{vectors.schema.toDDL()}, cell bigint, buckets binary"
            bucketed = vectors.mapInArrow(
                partial(_assign_buckets, table, cells, is_query), schema
            )
            return bucketed.withColumn("is_query", F.lit(is_query))

        def rerank(tile: pa.Table) -> pa.Table:
            return _rerank_tile(tile, dimensions, k)

        bucketed = assign_cells(self.points, False).unionByName(
            assign_cells(queries, True), allowMissingColumns=True
        )
        grid_sizes = bucketed.groupBy("cell").agg(
            F.ceil(F.count_if(~F.col("is_query")) / self.block_rows).alias("rows"),
            F.ceil(F.count_if("is_query") / self.block_rows).alias("columns"),
        )
        tile_expr = """explode(if(
            is_query,
            transform(sequence(0, rows - 1), row -> array(row, pmod(xxhash64(vec_id), columns))),
            transform(sequence(0, columns - 1), each -> array(pmod(xxhash64(vec_id), rows), each))
        ))"""
        return (
            join_skewed(
                bucketed, grid_sizes.filter("rows > 0 AND columns > 0"), ["cell"]
            )
            .withColumn("tile", F.expr(tile_expr))
            .groupBy("cell", "tile")
            .applyInArrow(rerank, "query_id bigint, vec_id bigint, score double")
        )


def _with_infinite_bound(queries: DataFrame) -> DataFrame:
    return queries.withColumn("bound", F.lit(math.inf))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest candidates, deduplicated across hash tables."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def _filter_by_dimension(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == dimensions
    )
    return first_per_key(valid_vectors, ["vec_id"], ["embedding"])


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        combine_chunks(embeddings)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _assign_buckets(
    table: HashTables, cells: int, is_query: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per vector and cell, with a point's bucket or a query's probed buckets."""
    compute_buckets = table.probe_sequences if is_query else table.buckets
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            chunk = batch.slice(start, _ROW_BATCH_SIZE)
            buckets = compute_buckets(
                _to_matrix(chunk["embedding"], table.directions.shape[2])
            ).ravel()
            row_indices = np.arange(len(buckets)) // (len(buckets) // len(chunk))
            cell_ids = (mix_hash64(buckets.view(np.uint64)) >> np.uint64(24)).astype(
                np.int64
            ) % cells
            group_keys = row_indices * cells + cell_ids
            sort_order = np.argsort(group_keys, kind="stable")
            group_offsets = np.append(
                np.flatnonzero(mark_run_starts(group_keys[sort_order])), len(buckets)
            )
            first_indices = sort_order[group_offsets[:-1]]
            yield (
                chunk.take(row_indices[first_indices])
                .append_column("cell", pa.array(cell_ids[first_indices]))
                .append_column("buckets", to_binary(buckets[sort_order], group_offsets))
            )


def _rerank_tile(tile: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's nearest points in its buckets. A pair scores the same in every tile."""
    is_query = tile["is_query"].to_numpy()
    queries = tile.filter(is_query)
    points = tile.filter(~is_query)
    ids = points["vec_id"].to_numpy()
    vectors = _to_matrix(points["embedding"], dimensions)
    buckets, bucket_indices = np.unique(
        from_binary(points["buckets"], np.int64)[0], return_inverse=True
    )

    results = [(ids[:0], ids[:0], np.zeros(0))]
    for batch in (
        queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE) if len(ids) else ()
    ):
        probed_buckets, offsets = from_binary(batch["buckets"], np.int64)
        positions = np.minimum(buckets.searchsorted(probed_buckets), len(buckets) - 1)
        bucket_exists = buckets[positions] == probed_buckets
        probe_mask = np.zeros((len(batch), len(buckets)), bool)
        probe_mask[
            get_row_indices(offsets)[bucket_exists], positions[bucket_exists]
        ] = True

        point_indices = np.flatnonzero(probe_mask.any(axis=0)[bucket_indices])
        query_ids = batch["vec_id"].to_numpy()
        candidate_mask = probe_mask.take(bucket_indices[point_indices], axis=1) & (
            ids[point_indices] != query_ids[:, None]
        )
        query_vectors = _to_matrix(batch["embedding"], dimensions)
        bounds = batch["bound"].to_numpy()
        query_indices, neighbour_ids, scores = find_nearest_candidates(
            query_vectors,
            vectors[point_indices],
            ids[point_indices],
            candidate_mask,
            bounds,
            k,
        )
        results.append((query_ids[query_indices], neighbour_ids, scores))
    return pa.table(
        [*map(np.concatenate, zip(*results))], names=["query_id", "vec_id", "score"]
    )
