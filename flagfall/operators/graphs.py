"""Iterative zone graph algorithms. Checkpoints in shared storage truncate lineage, so executor loss costs one step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.operators.joins import broadcast_if_within_limit, spread
from flagfall.storage import materialize

_HOPS_PER_CHECKPOINT = 5


def hops_from_seeds(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's minimum hop count from any seed, with null ``hops`` for unreachable nodes.

    Runs a multi-source breadth-first search over ``nodes`` (``node``, ``is_seed``) and ``edges`` (``source``,
    ``target``) until the frontier is empty. Each row stores its adjacency list, so a hop takes one shuffle and no join.
    """
    neighbors = edges.groupBy(expr("source AS node")).agg(
        expr("collect_set(target) AS neighbors")
    )
    state = materialize(
        nodes.selectExpr("node", "IF(is_seed, 0, NULL) AS hops").join(
            neighbors, "node", "left"
        )
    )
    depth = 0
    while not state.filter(f"hops = {depth}").isEmpty():
        for _ in range(_HOPS_PER_CHECKPOINT):
            receivers = f"IF(hops = {depth} AND neighbors IS NOT NULL, array_append(neighbors, node), array(node))"
            state = (
                state.selectExpr(
                    "node AS sender",
                    "neighbors",
                    "hops",
                    f"explode({receivers}) AS node",
                )
                .groupBy("node")
                .agg(
                    expr("first(neighbors) FILTER (WHERE sender = node) AS neighbors"),
                    expr("min(hops + int(sender != node)) AS hops"),
                )
            )
            depth += 1
        state = materialize(state)
    return state.select("node", "hops")


def shortest_paths(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Return the minimum ``cost`` from each ``source`` to every other ``target``, and the fewest ``legs`` at that cost.

    ``edges`` has one row per ordered pair, with a positive integer ``cost``. A shortest path of more than k legs starts
    with one of exactly k, so extending only those prefixes by the known paths doubles the length covered per iteration.
    """
    # Encode cost and legs as one integer, because min() over a struct would force a sort-based aggregation.
    base = 2 * max_nodes
    min_encoded = f"min(cost * {base} + legs)"
    paths = edges.selectExpr("source", "target", "cost", "1 AS legs")
    length = 1
    while not (prefixes := paths.filter(f"legs = {length}")).isEmpty():
        suffixes = broadcast_if_within_limit(
            paths.toDF("via", "target", "tail_cost", "tail_legs"), max_nodes**2
        )
        extended = (
            spread(prefixes, "source", max_nodes)
            .withColumnRenamed("target", "via")
            .join(suffixes, "via")
            .filter("source != target")
            .selectExpr("source", "target", "cost + tail_cost", "legs + tail_legs")
        )
        paths = materialize(
            paths.union(extended)
            .groupBy("source", "target")
            .agg(
                expr(f"{min_encoded} div {base} AS cost"),
                expr(f"int({min_encoded} % {base}) AS legs"),
            )
        )
        length *= 2
    return paths


def expected_rewards(
    transitions: DataFrame, rewards: Sequence[str], steps: int, max_nodes: int
) -> DataFrame:
    """Return the expected sum of ``rewards`` over a random walk of ``steps`` transitions from each ``source``.

    ``transitions`` has one row per ``source`` and ``target``, with the transition count as ``weight`` and the sum of
    each reward. A walk ends early at a node with no outgoing edges. The result also has each source's total weight.
    """
    transitions = materialize(
        transitions.select("source", "target", "weight", *rewards)
    )
    aggs = [
        expr(
            f"sum({name} + weight * coalesce(later_{name}, 0)) / sum(weight) AS {name}"
        )
        for name in rewards
    ]
    with_future = transitions.selectExpr(
        "*", *(f"0D AS later_{name}" for name in rewards)
    )
    for _ in range(steps - 1):
        future_rewards = (
            with_future.groupBy("source")
            .agg(*aggs)
            .toDF("target", *(f"later_{name}" for name in rewards))
        )
        with_future = transitions.join(
            broadcast_if_within_limit(future_rewards, max_nodes), "target", "left"
        )
    return with_future.groupBy("source").agg(expr("sum(weight) AS weight"), *aggs)
