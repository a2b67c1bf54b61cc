"""Record linkage for related documents and duplicate items, using connected components over shared values."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import total
from ledgerflow.functions.items import strip_hyphens
from ledgerflow.functions.text import all_not_null, trim_to_null
from ledgerflow.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from ledgerflow.operators.feed import with_customer
from ledgerflow.operators.lookup import join_skewed
from ledgerflow.sources.scratch import materialize


def group_related_documents(feed: DataFrame) -> DataFrame:
    """Group each customer's documents into families: connected components linked by shared purchase orders."""
    document_rows = with_customer(feed).filter(
        all_not_null("customer", "invoice_cm_number")
    )
    # The length suffix prevents node id collisions between different (document, customer) pairs.
    node_id = F.expr("concat(invoice_cm_number, customer, ':', length(customer))")
    components = connected_components(
        build_shared_value_edges(
            document_rows.withColumn("node", node_id), ["cust_po_number", "customer"]
        )
    )

    documents = document_rows.groupBy("customer", "invoice_cm_number").agg(
        F.sum("quantity").alias("quantity")
    )
    labeled_documents = materialize(
        documents.withColumn("node", node_id)
        .join(components, "node", "left")
        .drop("node")
    )
    component_stats = (
        labeled_documents.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min("invoice_cm_number").alias("family_number"),
            F.count("*").alias("family_size"),
            total("quantity").alias("family_quantity"),
        )
    )
    return join_skewed(labeled_documents, component_stats, ["component"]).selectExpr(
        "customer",
        "invoice_cm_number",
        "coalesce(family_number, invoice_cm_number) AS family_number",
        "coalesce(family_size, 1) AS family_size",
        "CAST(coalesce(family_quantity, quantity, 0) AS DECIMAL(28,4)) AS family_quantity",
    )


def cluster_items(catalog: DataFrame) -> DataFrame:
    """Cluster item ids linked directly or transitively by a shared code (ignoring hyphens) or description."""
    description = F.translate(
        trim_to_null("description"), string.ascii_uppercase, string.ascii_lowercase
    )
    match_keys = catalog.select(
        F.col("inventory_item_id").alias("node"),
        F.posexplode(F.array(strip_hyphens("item_code"), description)).alias(
            "kind", "value"
        ),
    )
    components = connected_components(
        build_shared_value_edges(match_keys, ["value", "kind"])
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_skewed(components, clusters, ["component"]).selectExpr(
        "node AS inventory_item_id", "cluster_id", "cluster_size"
    )
