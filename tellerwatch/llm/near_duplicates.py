"""Cluster near-duplicate documents using LSH banding of min-max hash signatures.

Documents that share a bucket are candidates, but candidate pairs are never materialized:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each bucket's leader is its most central member, the one with the largest total bucket size.
   Buckets with the same leader form a pool, so a pair sharing many bands is compared about once.
3. Every document is compared with its nearest leader, which resolves most of a duplicate cluster.
4. If a pool still has several clusters, documents outside the largest are compared with all
   members, so no link between candidates is lost regardless of bucket size. Large pools are
   first pruned using the number of shingles exclusive to each member.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.llm import minmax
from tellerwatch.llm.components import find_connected_components
from tellerwatch.llm.minmax import SimilaritySettings
from tellerwatch.llm.overlaps import BLOCK_SHINGLES, confirm_links, prune_large_pools
from tellerwatch.llm.tasks import as_text, apply_in_slices
from tellerwatch.operators.membership import (
    bloom_prefilter,
    bloom_semi_join,
    bloom_anti_join,
)
from tellerwatch.operators.skew import join_skewed, first_per_key
from tellerwatch.sources.folders import ScratchSpace, materialize


def find_near_duplicates(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Links are verified against the full sets of 64-bit shingle hashes. Each connected component is
    identified by its smallest ``doc_id``, and that document is kept.

    Text that is null or has no words has no shingles and matches nothing. Rows with the same id
    are treated as one document, and each gets an output row. Rows with a null id are kept and
    have no component. Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    compute_sketches = partial(minmax.sketches, settings=settings)
    confirm = partial(confirm_links, settings=settings, block_shingles=block_shingles)
    with ScratchSpace(spark) as scratch:
        sketch_col = apply_in_slices(
            spark, compute_sketches, as_text("text"), minmax.SKETCH_SCHEMA
        ).alias("sketch")
        sketches = scratch.store(
            texts.select("doc_id", sketch_col).select("doc_id", "sketch.*")
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        exact_duplicates = scratch.store(_find_identical_shingle_sets(valid_sketches))
        pools = _build_candidate_pools(
            bloom_anti_join(
                valid_sketches, exact_duplicates, ["doc_id", "fingerprint"]
            ),
            scratch,
        )

        candidates = scratch.store(
            bloom_semi_join(texts, pools, ["doc_id"]).withColumn(
                "text", as_text("text")
            )
        )
        leader_links = scratch.store(
            confirm(_group_by_nearest_leader(pools), candidates)
        )
        unresolved_pools = _find_multi_leader_pools(pools, leader_links, scratch)
        unresolved_pools = prune_large_pools(
            unresolved_pools, candidates, settings, block_shingles, scratch
        )
        remaining_links = confirm(
            unresolved_pools, bloom_prefilter(candidates, unresolved_pools, ["doc_id"])
        )

        links = (
            exact_duplicates.select("doc_id", "original")
            .union(leader_links)
            .union(remaining_links)
        )
        roots = find_connected_components(links, scratch).toDF("doc_id", "root")
        return materialize(
            sketches.join(roots, "doc_id", "left").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(root, doc_id) AS component_id",
                "root IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep each cluster's lowest-id document with all its columns, deduplicating repeated ids."""
    duplicate_ids = materialize(
        find_near_duplicates(documents, settings)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    unique_docs = bloom_anti_join(documents, duplicate_ids, ["doc_id"])
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    repeated_id_docs = bloom_semi_join(
        documents, duplicate_ids.filter("kept"), ["doc_id"]
    )
    keyed_rows = repeated_id_docs.select("doc_id", F.struct("*").alias("row"))
    return unique_docs.union(
        first_per_key(keyed_rows, ["doc_id"], [F.desc("row.text")]).select("row.*")
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return documents whose shingle set equals that of an ``original`` with a smaller id."""
    fingerprints = sketches.select("doc_id", "fingerprint")
    fingerprint_groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_groups = fingerprint_groups.filter("original != last").drop("last")
    return join_skewed(fingerprints, duplicate_groups, ["fingerprint"]).filter(
        "doc_id != original"
    )


def _build_candidate_pools(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per ``pool`` member, with its ``nearest`` other leader and ``top`` pool."""
    bucket_entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = scratch.store(
        bucket_entries.groupBy("bucket").count().filter("count > 1")
    )
    doc_window = Window.partitionBy("doc_id")
    centrality = F.sum("count").over(doc_window).alias("centrality")
    bucket_members = scratch.store(
        join_skewed(
            bloom_prefilter(bucket_entries, shared_buckets, ["bucket"]),
            shared_buckets,
            ["bucket"],
        ).select("bucket", F.struct(centrality, "doc_id", "n_shingles").alias("member"))
    )
    leaders = bucket_members.groupBy("bucket").agg(F.max("member").alias("leader"))
    leader_sort_key = F.when(
        F.expr("leader.doc_id != doc_id"), F.struct("count", "leader")
    )
    return scratch.store(
        join_skewed(bucket_members, leaders, ["bucket"])
        .groupBy("leader", "member.doc_id", "member.n_shingles")
        .count()
        .select(
            F.col("leader.doc_id").alias("pool"),
            "doc_id",
            "n_shingles",
            F.max(leader_sort_key).over(doc_window)["leader"].alias("nearest"),
            F.max("leader").over(doc_window)["doc_id"].alias("top"),
        )
    )


def _group_by_nearest_leader(pools: DataFrame) -> DataFrame:
    """Group documents by the leader they share most bands with, making it the only probe."""
    return (
        pools.filter("pool = nearest.doc_id")
        .selectExpr(
            "pool",
            "stack(2, doc_id, n_shingles, false, pool, nearest.n_shingles, true)"
            " AS (doc_id, n_shingles, is_probe)",
        )
        .distinct()
        .withColumn("label", F.col("doc_id"))
    )


def _find_multi_leader_pools(
    pools: DataFrame, leader_links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return pools that span several clusters, marking members outside the largest as probes.

    A pool is skipped if all its members share a different top pool, since that pool contains it.
    """
    labelled_members = scratch.store(
        pools.join(leader_links.toDF("doc_id", "root"), "doc_id", "left").selectExpr(
            "pool", "doc_id", "n_shingles", "top", "coalesce(root, doc_id) AS label"
        )
    )
    unresolved_pools = (
        labelled_members.groupBy("pool", "label")
        .agg(
            F.count("*").alias("size"),
            F.min("top").alias("low"),
            F.max("top").alias("high"),
        )
        .groupBy("pool")
        .agg(
            F.max(F.struct("size", "label"))["label"].alias("largest"),
            F.expr("count(*) > 1 AND (min(low) != max(high) OR min(low) = pool)").alias(
                "open"
            ),
        )
        .filter("open")
    )
    return scratch.store(
        join_skewed(labelled_members, unresolved_pools, ["pool"]).selectExpr(
            "pool", "doc_id", "n_shingles", "label", "label != largest AS is_probe"
        )
    )
