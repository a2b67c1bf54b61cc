"""Tests for record linkage against a union-find reference implementation."""

import random
from collections import defaultdict
from functools import partial

import pytest

from ledgerflow.audits import linking
from ledgerflow.audits.queries import document_families, duplicate_item_clusters
from ledgerflow.operators.components import connected_components
from ledgerflow.sources.sql import BASE_CTES
from tests.support import run_sql, collect_sorted_tuples


def find_connected_components(node_values):
    """Return sorted components from (node, value) pairs, linking nodes that share a non-null value."""
    parents, first_node_by_value = {}, {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for node, value in node_values:
        parents[find_root(node)] = find_root(
            node if value is None else first_node_by_value.setdefault(value, node)
        )
    components = defaultdict(list)
    for node in sorted(parents):
        components[find_root(node)].append(node)
    return sorted(components.values())


def fetch_sql_rows(folder, sql):
    return [
        tuple(row.values()) for row in run_sql(folder, f"{BASE_CTES} {sql}").to_pylist()
    ]


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1000 + n) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "node long, other long"), edges_per_task
    )
    expected = find_connected_components(
        (node, edge) for edge in edges for node in edge
    )
    assert find_connected_components(labels_df.collect()) == expected
    assert labels_df.count() == sum(map(len, expected))


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        spark.range(0).selectExpr("id AS node", "id AS other")
    ).isEmpty()


@pytest.mark.parametrize(
    "tables, edges_per_task",
    [("small_tables", 9999), ("small_tables", 30), ("awkward", 9999)],
)
def test_document_families(spark, request, monkeypatch, tables, edges_per_task):
    monkeypatch.setattr(
        linking,
        "connected_components",
        partial(connected_components, edges_per_task=edges_per_task),
    )
    folder = request.getfixturevalue(tables)
    rows = fetch_sql_rows(
        folder,
        """SELECT customer, invoice_cm_number, cust_po_number, quantity FROM feed
        WHERE customer IS NOT NULL AND invoice_cm_number IS NOT NULL""",
    )
    units = defaultdict(int)
    for customer, document_number, _, quantity in rows:
        units[customer, document_number] += quantity or 0
    families = find_connected_components(
        ((customer, document_number), po_number and (customer, po_number))
        for customer, document_number, po_number, _ in rows
    )
    expected = [
        (*document, family[0][1], len(family), sum(units[member] for member in family))
        for family in families
        for document in family
    ]
    assert max(map(len, families)) > 3
    assert collect_sorted_tuples(document_families(spark, folder)) == sorted(expected)


@pytest.mark.parametrize(
    "tables, edges_per_task",
    [("medium_tables", 10_000), ("awkward", 10_000), ("awkward", 10)],
)
def test_duplicate_item_clusters(spark, request, monkeypatch, tables, edges_per_task):
    monkeypatch.setattr(
        linking,
        "connected_components",
        partial(connected_components, edges_per_task=edges_per_task),
    )
    folder = request.getfixturevalue(tables)
    rows = fetch_sql_rows(
        folder,
        "SELECT inventory_item_id, item_key, nullif(trim(description, ' '), '') FROM keyed_catalog",
    )
    # Encode descriptions as bytes so only ASCII letters are lowercased and they never match an item code.
    match_keys = [
        (item, value)
        for item, code, text in rows
        for value in (code, text and text.encode().lower())
    ]
    clusters = [
        cluster for cluster in find_connected_components(match_keys) if len(cluster) > 1
    ]
    assert max(map(len, clusters)) > 2
    expected = [
        (item, cluster[0], len(cluster)) for cluster in clusters for item in cluster
    ]
    assert collect_sorted_tuples(duplicate_item_clusters(spark, folder)) == sorted(
        expected
    )
