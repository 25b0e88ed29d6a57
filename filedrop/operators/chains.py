"""Resolve chains of links to their terminal nodes by pointer jumping, in O(log chain length) passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.scratch import materialize_as_parquet

# Joins per pass. Each pass multiplies the distance a pointer covers by _HOPS_PER_PASS + 1.
_HOPS_PER_PASS = 3


def resolve_chains(links: DataFrame) -> DataFrame:
    """Given ``(node, next)`` rows, return each ``node``, its terminal node ``last``, and the distance in ``steps``.

    A null ``next`` ends a chain. Nodes that lead into a cycle or to a missing node are dropped.
    Each node keeps a pointer to its furthest known successor, and each pass advances it by following
    that successor's pointer. Iteration stops when a pass no longer reduces the number of unresolved nodes.
    """
    pointers = materialize_as_parquet(
        links.selectExpr(
            "node",
            "coalesce(next, node) AS last",
            "bigint(next IS NOT NULL) AS steps",
            "next IS NULL AS ended",
        )
    )
    resolved = pointers.where("ended")
    unresolved = pointers.where("NOT ended")
    n_unresolved = unresolved.count()
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        lookup = resolved.unionByName(unresolved).toDF(
            "last", "further", "more_steps", "then_ended"
        )
        for _ in range(_HOPS_PER_PASS):
            unresolved = unresolved.join(lookup, "last").select(
                "node",
                F.col("further").alias("last"),
                (F.col("steps") + F.col("more_steps")).alias("steps"),
                F.col("then_ended").alias("ended"),
            )
        pointers = materialize_as_parquet(unresolved)
        resolved = resolved.unionByName(pointers.where("ended"))
        unresolved = pointers.where("NOT ended")
        n_unresolved, prev_n_unresolved = unresolved.count(), n_unresolved
    return resolved.drop("ended")
