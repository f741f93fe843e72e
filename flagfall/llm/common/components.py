"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.llm.common.groups import SaltedGroups
from flagfall.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no output row.

    ``links`` is an edge list with the same two columns, where ``root`` < ``node``. The edge count never grows, and each
    step is checkpointed to shared storage, so losing an executor requires recomputing at most one step.
    """
    links = materialize(links.select("node", "root").distinct())
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(links):
        links = materialize(next(steps)(links).distinct())
    return links


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbors to the smallest of them."""
    with_min = SaltedGroups(links, "node", spread_by="root").with_summary(
        "min(root) AS least"
    )
    return with_min.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    bidirectional = links.selectExpr(
        "stack(2, node, root, root, node) AS (center, neighbor)"
    )
    with_min = SaltedGroups(bidirectional, "center", spread_by="neighbor").with_summary(
        "min(neighbor) AS least"
    )
    return with_min.filter("neighbor > center").selectExpr(
        "neighbor AS node", "least(center, least) AS root"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node that has a root appears in exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    unresolved = (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS tangled"))
        .filter("tangled")
    )
    return unresolved.count() == 0
