"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import LookupTable
from millrace.schemas import columns
from millrace.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(node, other)`` with its ``component`` representative.

    Each iteration relabels every node with its leader: the node with the lowest hash among those
    known to be connected to it. This contracts the graph by a constant factor regardless of
    topology, so even a long chain converges in O(log n) iterations, each cheaper than the last.
    Self-loops are ignored.
    """
    leader_mappings: list[DataFrame] = []
    edges_df = _materialize_without_self_loops(edges_df)
    while not edges_df.isEmpty():
        leaders = LookupTable(
            materialize(_select_leaders(edges_df, seed=len(leader_mappings))), ["node"]
        )
        leader_mappings.append(leaders.table)
        edges_df = _materialize_without_self_loops(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges_df, leaders), leaders
            )
        )

    labels_df = leader_mappings.pop() if leader_mappings else edges_df
    for mapping_df in reversed(leader_mappings):
        component_lookup = LookupTable(
            labels_df.toDF("leader", "component"), ["leader"]
        )
        resolved_df = component_lookup.join(mapping_df, spread_by=["node"])
        component = F.coalesce("component", "leader").alias("component")
        labels_df = materialize(resolved_df.select("node", component))
    return labels_df.toDF("node", "component")


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader from the nodes reachable within any single Arrow batch of edges.

    Candidates always include direct neighbours, which guarantees progress. Running union-find
    within a batch needs no shuffle and avoids a long tail of iterations once the graph is small.
    """

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["node"], batch["other"]])
            ranks = pa.concat_arrays([batch["node_rank"], batch["other_rank"]])
            nodes = endpoints.take(compute.sort_indices(ranks)).unique()
            left, right = (
                compute.index_in(endpoints, value_set=nodes).to_numpy().reshape(2, -1)
            )
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                lower, higher = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, higher, lower)
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "leader": nodes.take(root)})

    def compute_rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column).alias(f"{column}_rank")

    node_type = edges_df.schema["node"].dataType
    ranked_df = edges_df.select(
        "node", "other", compute_rank("node"), compute_rank("other")
    )
    candidates_df = ranked_df.mapInArrow(
        find_local_leaders, columns(node=node_type, leader=node_type)
    )
    min_rank_leader = F.min(F.struct(compute_rank("leader"), "leader"))["leader"]
    return candidates_df.groupBy("node").agg(min_rank_leader.alias("leader"))


def _relabel_and_reverse_edges(edges_df: DataFrame, leaders: LookupTable) -> DataFrame:
    joined_df = leaders.join(edges_df, spread_by=["other"], how="inner")
    return joined_df.select(
        F.col("other").alias("node"), F.col("leader").alias("other")
    )


def _materialize_without_self_loops(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize(edges_df.filter("node <> other").select(*endpoints).distinct())
