"""Connected components by iterative graph contraction.

In each iteration, every node points to its lowest-hash neighbour, then merges into either that
neighbour or the node it points to, whichever has the lower hash. Edges are then rewritten between
the merged nodes. A star collapses immediately, and reseeding the hash in each iteration shortens a
chain by a constant fraction regardless of its ids, so the iteration count is logarithmic in the
size of the largest component (see Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale
via Local Contractions", 2018). A fully contracted component has no edges and adds no further cost,
and no task ever collects a node's adjacency list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from payledger.functions import alias_columns
from payledger.operators.joins import join_null_safe
from payledger.session import materialize
from payledger.sources.files import working_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges (`a`, `b`) with its component's minimum (`first`) and `size`.

    Nodes may be of any orderable type. Self-loops and edges with a null endpoint are ignored.
    """
    with working_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(_deduplicate_edges(edges))
        merges = []
        while not merges or not edges.isEmpty():
            merges.append(checkpoint(_choose_merge_targets(edges, seed=len(merges))))
            edges = checkpoint(_contract_edges(edges, merges[-1]))
        members = materialize(_resolve_merges(merges))
    components = members.groupBy("target").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    return join_null_safe(members, components, ["target"]).drop("target")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = alias_columns(a=least("a", "b"), b=greatest("a", "b"))
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "near")
    )
    pointers = symmetric_edges.groupBy("node").agg(
        min_by("near", hash_node("near")).alias("near")
    )
    next_hops = pointers.select(*alias_columns(near="node", far="near"))
    target = when(hash_node("near") < hash_node("far"), col("near")).otherwise(
        col("far")
    )
    return join_null_safe(pointers, next_hops, ["near"]).select(
        "node", target.alias("target")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(merges.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return _deduplicate_edges(edges)


def _resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Resolve each original node's final target, working back from the last (smallest) iteration."""
    resolved = merges[-1]
    for previous_merges in reversed(merges[:-1]):
        final_targets = resolved.select(*alias_columns(target="node", final="target"))
        resolved = previous_merges.join(final_targets, "target", "left").select(
            "node", coalesce("final", "target").alias("target")
        )
    return resolved
