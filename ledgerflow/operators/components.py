"""Connected components for grouping transitively linked records.

Each iteration finds the components within each edge partition, then contracts every node into the
node with the lowest pseudo-random priority among those it was merged with. This removes a constant
fraction of the nodes on average, so the iteration count is logarithmic even for a long path.
Edges are partitioned by both endpoints, so a node with millions of edges does not cause skew.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import all_not_null
from ledgerflow.operators.lookup import join_lookup, join_skewed
from ledgerflow.sources.scratch import materialize

EDGES_PER_TASK = 250_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_shared_value_edges(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Link each ``node`` to the lowest node with the same ``value_columns``, avoiding all-pairs edges."""
    node_values = materialize(
        df.filter(all_not_null(*value_columns))
        .select("node", *value_columns)
        .distinct()
    )
    hubs = node_values.groupBy(*value_columns).agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    edges = join_skewed(node_values, hubs.filter("holders > 1"), value_columns, "inner")
    return edges.filter("node <> other").select("node", "other")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in the edges (``node``, ``other``) with its ``component``, identified by a member node."""
    parent_mappings = []
    for iteration in count():
        edges = materialize(edges)
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        if num_partitions == 1:
            local_roots = _find_roots_per_partition(edges.coalesce(1), seed=iteration)
            break
        local_roots = materialize(
            _find_roots_per_partition(
                edges.repartition(num_partitions, "node", "other"), seed=iteration
            )
        )
        parents = materialize(
            local_roots.groupBy("node").agg(
                F.expr("min(struct(priority, root)).root AS parent")
            )
        )
        parent_mappings.append(parents)
        edges = _contract_edges(local_roots, parents)

    labels = materialize(local_roots.selectExpr("node", "root AS component"))
    for parents in reversed(parent_mappings):
        joined = join_skewed(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"]
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, parent) AS component")
        )
    return labels


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest reachable node for each node ``0 .. num_nodes - 1`` of a small in-memory graph."""
    # Union-find: attach each edge's higher root to its lower root, compress paths, and repeat.
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(local_roots: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, dropping self-loops and duplicate edges."""
    root_parents = parents.selectExpr("node AS root", "parent AS root_parent")
    endpoints = join_lookup(
        join_skewed(local_roots.filter("node <> root"), root_parents, ["root"]),
        parents,
        ["node"],
    )
    edges = endpoints.selectExpr(
        "greatest(parent, root_parent) AS node", "least(parent, root_parent) AS other"
    )
    return edges.filter("node <> other").distinct()


def _find_roots_per_partition(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the ``root`` with the lowest ``priority`` reachable within each partition."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        column_names = ["priority", "node"]
        endpoint_tables = [
            table.select([f"{endpoint}_priority", endpoint]).rename_columns(
                column_names
            )
            for endpoint in ("node", "other")
        ]
        endpoints = pa.concat_tables(endpoint_tables)
        nodes = (
            endpoints.group_by(column_names)
            .aggregate([])
            .sort_by([(name, "ascending") for name in column_names])
        )
        left, right = np.split(
            pc.index_in(endpoints["node"], nodes["node"].combine_chunks()).to_numpy(), 2
        )
        roots = nodes.take(local_connected_components(nodes.num_rows, left, right))
        yield from pa.table(
            {
                "node": nodes["node"],
                "root": roots["node"],
                "priority": roots["priority"],
            }
        ).to_batches()

    node_type = edges.schema["node"].dataType.simpleString()
    with_priorities = edges.withColumns(
        {
            f"{endpoint}_priority": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in ("node", "other")
        }
    )
    return with_priorities.mapInArrow(
        find_roots, f"node {node_type}, root {node_type}, priority bigint"
    )
