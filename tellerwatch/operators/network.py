"""Graph algorithms over accounts linked by shared customers.

Each iteration uses joins and aggregations, so no task holds a high-degree account's adjacency list.
Each loop checkpoints to shared storage, which truncates the lineage and tolerates executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.operators.membership import bloom_prefilter
from tellerwatch.operators.skew import join_skewed
from tellerwatch.sources.folders import ScratchSpace, materialize

# Most searches converge within this many iterations. Only longer ones incur graph contraction.
_PLAIN_PASSES = 12

# Contracting a node of degree three or less adds no more edges than it removes.
_MAX_BYPASS_DEGREE = 3

# Planning slows down as the query plan grows, so risk scores are checkpointed at this interval.
_PASSES_PER_CHECKPOINT = 3


def filter_linking_transactions(transactions: DataFrame) -> DataFrame:
    """Filter valid transactions to those with a non-empty ``account_id`` and ``customer_id``."""
    return transactions.filter("account_id != '' AND customer_id != ''")


def get_account_links(transactions: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``account_id`` and ``customer_id``."""
    return (
        filter_linking_transactions(transactions)
        .select("account_id", "customer_id")
        .distinct()
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "next")
    reverse = F.struct(F.col("next").alias("node"), F.col("node").alias("next"))
    return edges.select(
        F.inline(F.array(forward, reverse)), *edges.drop("node", "next").columns
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark decides on each broadcast independently, based on compressed size. In a loop that would
    collect one row per node to the driver on every iteration.
    """
    return df.hint("merge")


def find_connected_accounts(links: DataFrame) -> DataFrame:
    """Label each account with its connected component's ID (the smallest account ID) and size."""
    with ScratchSpace(links.sparkSession) as scratch:
        links = scratch.store(links)
        # Link each customer's accounts to the smallest one (a star) rather than pairwise.
        min_accounts = links.groupBy("customer_id").agg(
            F.min("account_id").alias("next")
        )
        edges = scratch.store(
            join_skewed(links, min_accounts, ["customer_id"]).selectExpr(
                "account_id AS node", "next"
            )
        )
        accounts = edges.groupBy("node").agg(
            F.count_if(F.expr("node = next")).alias("customers")
        )
        labelled = materialize(
            accounts.join(
                _find_connected_components(edges.filter("node != next"), scratch),
                "node",
                "left",
            )
            .withColumn("leader", F.coalesce("leader", "node"))
            .withColumnRenamed("node", "account_id")
        )
    components = labelled.groupBy("leader").agg(
        F.min("account_id").alias("group_id"),
        F.count("*").alias("group_accounts"),
        F.sum("customers").alias("group_customers"),
    )
    return join_skewed(labelled, components, ["leader"]).drop("leader", "customers")


def _find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` with the representative (``leader``) of its connected component.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    drops self-loops. The hash changes per iteration, so a constant fraction of the nodes is removed
    each time and even a chain takes O(log n) iterations (randomised contraction, Bögeholz et al.
    2020).
    """
    labels_by_level = []
    for level in count():
        neighbours = _symmetrise_edges(edges).selectExpr(
            "node", "explode(array(node, next)) AS next"
        )
        representatives = neighbours.groupBy("node").agg(
            F.min(F.struct(F.xxhash64("next", F.lit(level)), "next")).next.alias(
                "leader"
            )
        )
        labels = scratch.store(representatives)
        labels_by_level.append(labels)
        for endpoint in ("node", "next"):
            edges = join_skewed(
                edges, labels.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.withColumn(endpoint, F.col("leader")).drop("leader")
        contracted_edges = edges.filter("node != next").selectExpr(
            "least(node, next) AS node", "greatest(node, next) AS next"
        )
        edges, edge_count = scratch.store_measured(
            contracted_edges.distinct(), F.count("*")
        )
        if not edge_count:
            break

    components = labels_by_level.pop()
    for labels in reversed(labels_by_level):
        root_labels = components.selectExpr("node AS leader", "leader AS final")
        components = join_skewed(labels, root_labels, ["leader"], "left").selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    return components


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable account's nearest source and its distance in ``hops``.

    Ties are broken by the smallest source ID.

    Each iteration relaxes the outgoing edges of the frontier (the nodes just updated) and stores
    only the improved paths. Long searches also contract the graph on each iteration, so chains and
    trees of any shape take O(log n) iterations. Contracted nodes get their distances from their
    neighbours at the end, in reverse order of contraction.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        links = scratch.store(links)
        edges = scratch.store(_build_weighted_edges(links))
        distances = scratch.pile("node string, distance bigint, source string")
        frontier, frontier_size = distances.add(
            links.select("account_id")
            .distinct()
            .join(sources.select("account_id").distinct(), "account_id")
            .selectExpr(
                "concat('a', account_id) AS node",
                "0L AS distance",
                "account_id AS source",
            )
        )
        in_edges_by_level = []
        iteration_counter = count(1)
        while frontier_size:
            if next(iteration_counter) > _PLAIN_PASSES:
                edges, in_edges = _contract_low_degree_nodes(
                    edges, frontier, len(in_edges_by_level), scratch
                )
                in_edges_by_level.append(in_edges)
            frontier, frontier_size = distances.add(
                _relax_edges(frontier, edges, distances.read())
            )
        for in_edges in reversed(in_edges_by_level):
            distances.add(
                _select_shortest_paths(_propagate_distances(distances.read(), in_edges))
            )
        return materialize(
            _select_shortest_paths(
                distances.read().filter(F.col("node").startswith("a"))
            ).selectExpr(
                "substr(node, 2) AS account_id",
                "CAST(distance DIV 2 AS int) AS hops",
                "source AS nearest_source",
            )
        )


def _select_shortest_paths(distances: DataFrame) -> DataFrame:
    """Return the minimum row per node, comparing the remaining columns in order."""
    shortest = F.min(F.struct(*distances.drop("node").columns)).alias("best")
    return distances.groupBy("node").agg(shortest).select("node", "best.*")


def _propagate_distances(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path by one edge to get candidate distances for neighbouring nodes."""
    joined = join_skewed(edges, distances, ["node"])
    return joined.selectExpr("next AS node", "distance + length AS distance", "source")


def _relax_edges(
    frontier: DataFrame, edges: DataFrame, distances: DataFrame
) -> DataFrame:
    """Return the candidate paths from the frontier that improve on ``distances``.

    A Bloom prefilter limits the shuffle to existing rows that may share a node with a candidate.
    """
    candidates = _propagate_distances(frontier, edges).withColumn("is_new", F.lit(True))
    existing = bloom_prefilter(distances, candidates, ["node"]).withColumn(
        "is_new", F.lit(False)
    )
    return (
        _select_shortest_paths(candidates.unionByName(existing))
        .filter("is_new")
        .drop("is_new")
    )


def _build_weighted_edges(links: DataFrame) -> DataFrame:
    """Build weighted edges from ``node`` to ``next``, where one hop has a ``length`` of 2.

    A customer with two accounts becomes a direct edge. A customer with more stays a separate node,
    half a hop from each account, which avoids pairwise edges.
    """
    customers = links.groupBy("customer_id").agg(
        F.count("*").alias("accounts"), F.min("account_id").alias("smallest")
    )
    return _symmetrise_edges(
        join_skewed(links, customers, ["customer_id"])
        .filter("accounts > 2 OR account_id != smallest")
        .selectExpr(
            "concat('a', account_id) AS node",
            "if(accounts > 2, concat('c', customer_id), concat('a', smallest)) AS next",
            "if(accounts > 2, 1L, 2L) AS length",
        )
        .distinct()
    )


def _contract_low_degree_nodes(
    edges: DataFrame, frontier: DataFrame, level: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Replace some low-degree nodes with shortcut edges, preserving shortest-path distances.

    The contracted nodes form an independent set and exclude the frontier. Returns the updated
    edges and the original incoming edges of the contracted nodes.
    """
    degrees = edges.groupBy("node").count().filter(F.col("count") <= _MAX_BYPASS_DEGREE)
    priority = F.struct("count", F.xxhash64("node", F.lit(level)), "node").alias("turn")
    eligible = degrees.join(frontier, "node", "anti").select("node", priority)
    is_deferred = F.bool_or(F.expr("next_turn < turn")).over(Window.partitionBy("node"))
    out_edges = scratch.store(
        join_skewed(
            join_skewed(edges, eligible, ["node"]),
            eligible.toDF("next", "next_turn"),
            ["next"],
            "left",
        )
        .select(*edges.columns, is_deferred.alias("waits"))
        .filter("waits IS NOT TRUE")
        .drop("waits")
    )
    in_edges = out_edges.selectExpr("next AS node", "node AS next", "length")
    shortcuts = (
        out_edges.toDF("node", "start", "lead_in")
        .join(out_edges, "node")
        .filter("start != next")
        .selectExpr("start AS node", "next", "lead_in + length AS length")
    )
    tombstones = out_edges.union(in_edges).withColumn("length", F.lit(0))
    shortest = (
        edges.union(shortcuts).union(tombstones).groupBy("node", "next").min("length")
    )
    return scratch.store(shortest.toDF(*edges.columns).filter("length > 0")), in_edges


def propagate_risk(links: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Run personalised PageRank through customers, seeded by accounts with a ``confirmed`` link.

    Accounts with no shared customer retain their initial risk, so they are excluded from the loop.
    Other accounts are included only once risk reaches them. No rows are collected to the driver.
    """
    initial_risk = F.col("confirmed").cast("double")
    pool_risk = F.expr("sum(risk * share_out) AS pooled")
    new_risk = (1 - damping) * F.max(initial_risk) + damping * F.expr(
        "sum(pooled * share_in)"
    )
    with ScratchSpace(links.sparkSession) as scratch:
        links = scratch.store(links)
        accounts = links.groupBy("account_id").agg(
            F.bool_or("confirmed").alias("confirmed"), F.count("*").alias("customers")
        )
        weights = scratch.store(_compute_transition_weights(links, accounts))
        scores = (
            weights.filter("confirmed")
            .select("account_id", initial_risk.alias("risk"))
            .distinct()
        )
        for iteration in range(1, num_iterations + 1):
            pools = (
                join_skewed(weights, _force_shuffle_join(scores), ["account_id"])
                .groupBy("pool")
                .agg(pool_risk)
            )
            contributions = join_skewed(
                weights, _force_shuffle_join(pools), ["pool"]
            ).groupBy("account_id")
            scores = contributions.agg(new_risk.alias("risk"))
            if iteration % _PASSES_PER_CHECKPOINT == 0:
                scores = scratch.store(scores)
        return materialize(
            accounts.join(_force_shuffle_join(scores), "account_id", "left").select(
                "account_id",
                "confirmed",
                F.coalesce("risk", initial_risk).alias("risk"),
            )
        )


def _compute_transition_weights(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute account-to-pool (``share_out``) and pool-to-account (``share_in``) weights.

    Each shared customer is a ``pool``. An account's unshared customers are merged into one pool,
    which acts as a self-loop.
    """
    customers = links.groupBy("customer_id").agg(F.count("*").alias("accounts"))
    shared_customers = customers.filter("accounts > 1")
    shared_links = join_skewed(
        links.drop("confirmed"), _force_shuffle_join(shared_customers), ["customer_id"]
    )
    degrees = accounts.join(
        _force_shuffle_join(shared_links.groupBy("account_id").count()), "account_id"
    )
    shared_weights = join_skewed(
        shared_links, _force_shuffle_join(degrees), ["account_id"]
    ).selectExpr(
        "account_id",
        "confirmed",
        "concat('c', customer_id) AS pool",
        "1 / customers AS share_out",
        "1 / accounts AS share_in",
    )
    self_loop_weights = degrees.filter("count < customers").selectExpr(
        "account_id",
        "confirmed",
        "concat('a', account_id)",
        "1 - count / customers",
        "1D",
    )
    return shared_weights.union(self_loop_weights)
