"""Document-level validation of the type mapping, transaction type and billed customer.

The result depends only on a document's type and customer, so the same two lookups work on both
headers and feed rows, and posting never has to join rows to their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import REJECTED, Messages
from ledgerflow.functions.text import concat_failure_reasons
from ledgerflow.operators.feed import DOCUMENT_KEY
from ledgerflow.operators.lookup import (
    join_broadcast_hot_keys,
    join_lookup,
    lookup_exactly_one,
    build_unique_lookup,
)

DOCUMENT_TYPE = "invoice_cm_type_description"


def distinct_headers(feed: DataFrame) -> DataFrame:
    """Return one row per document with its ``line_count``. The same number with another type is a separate document."""
    return feed.groupBy(*DOCUMENT_KEY).agg(F.count("*").alias("line_count"))


def map_document_type(type_map: DataFrame) -> DataFrame:
    """Map each feed document type to its ``type_name`` and ``order_type``, both null if it has duplicate mappings."""
    mapping = type_map.selectExpr(
        f"feed_type AS {DOCUMENT_TYPE}",
        "datamart_transaction_type AS type_name",
        "datamart_order_type AS order_type",
    )
    return build_unique_lookup(mapping, [DOCUMENT_TYPE], count_as="mapping_count")


def resolve_trx_type(mapped_types: DataFrame, type_accounts: DataFrame) -> DataFrame:
    """Add ``header_type_id`` and ``type_class`` from the unique case-insensitive match on ``type_name``.

    Types without a revenue account are ignored, so they cannot make a name ambiguous.
    """
    types_by_name = type_accounts.selectExpr(
        "upper(type_name) AS _name", "cust_trx_type_id AS header_type_id", "type_class"
    )
    return lookup_exactly_one(
        mapped_types.withColumn("_name", F.upper("type_name")), types_by_name, ["_name"]
    ).drop("_name")


def validate_headers(
    df: DataFrame, document_types: DataFrame, billing: DataFrame, messages: Messages
) -> DataFrame:
    """Add the document's type and bill-to details, and a ``header_error`` listing every failed check."""
    joined = join_lookup(
        join_broadcast_hot_keys(df, billing, ["customer"]),
        document_types,
        [DOCUMENT_TYPE],
    )
    failure_reasons = concat_failure_reasons(
        (F.expr("mapping_count IS DISTINCT FROM 1"), messages.unmapped_type),
        (F.isnull("header_type_id"), messages.invalid_trx_type),
        (F.isnull("cust_account_id"), messages.no_bill_to),
    )
    return joined.withColumn("header_error", failure_reasons).drop(
        "mapping_count", "type_name"
    )


def get_valid_document_lines(validated_rows: DataFrame) -> DataFrame:
    """Return the rows of valid documents, keeping header details for line validation."""
    return validated_rows.filter("header_error IS NULL").drop("header_error")


def reject_documents(validated_rows: DataFrame) -> DataFrame:
    """Return the rows of invalid documents, marked as rejected with the header's error message."""
    invalid_rows = validated_rows.filter("header_error IS NOT NULL")
    status_updates = {
        "process_flag": F.lit(REJECTED),
        "error_msg": F.col("header_error"),
    }
    return invalid_rows.withColumns(status_updates).drop("header_error")
