"""Estimate the probability that posting rejects a feed line, using statuses from earlier runs.

A line is rejected if its item, document type or purchase order is invalid. Each item's rejection rate
is smoothed towards the rate for codes with the same character pattern; unseen codes use that rate alone.
Document type and purchase order length then scale the odds relative to the overall odds, as in naive Bayes.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DONE, REJECTED, Settings
from ledgerflow.functions.amounts import total
from ledgerflow.operators.items import normalize_feed_items
from ledgerflow.operators.lookup import join_lookup, join_skewed
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import Books

FEATURE_COLUMNS = ("item_key", "shape", "document_type", "order_length")

# Pseudo-count of lines given to the fallback rate when smoothing a feature value's observed rate.
PRIOR_LINES = 1

# Maps each feature to a table of labelled and rejected line counts per feature value.
Model = Mapping[str, DataFrame]


def build_line_features(feed: DataFrame, settings: Settings) -> DataFrame:
    """Return each row's features and its ``rejected`` label, which is null unless the row is done or rejected."""
    flag = F.col("process_flag")
    letters_and_digits = string.ascii_uppercase + string.ascii_lowercase + string.digits
    return normalize_feed_items(feed, settings).select(
        "sequence_no",
        F.when(flag.isin(DONE, REJECTED), flag == REJECTED).alias("rejected"),
        "item_key",
        F.translate(
            "item_key", letters_and_digits, "A" * 26 + "a" * 26 + "9" * 10
        ).alias("shape"),
        F.col("invoice_cm_type_description").alias("document_type"),
        F.expr("ceil(length(cust_po_number) / 10) AS order_length"),
    )


def fit(lines: DataFrame) -> Model:
    labelled_lines = lines.filter("rejected IS NOT NULL")
    counts = F.expr("struct(count(*) AS seen, count_if(rejected) AS failed)")
    return {
        feature: labelled_lines.groupBy(feature).agg(counts.alias(f"by_{feature}"))
        for feature in FEATURE_COLUMNS
    }


def save(model: Model, books: Books) -> Books:
    draft = books.draft()
    run_concurrently(
        books.spark,
        *(
            partial(draft.replace, f"rejections_by_{feature}", model[feature])
            for feature in FEATURE_COLUMNS
        ),
    )
    return draft.publish()


def load(books: Books) -> Model:
    return {
        feature: books.read(f"rejections_by_{feature}") for feature in FEATURE_COLUMNS
    }


def score(lines: DataFrame, model: Model) -> DataFrame:
    """Return each line's rejection ``risk``, from 0 to 1. The line's own status does not affect its score."""
    labelled_count, rejected_count = (
        model["document_type"]
        .select("by_document_type.*")
        .agg(total("seen"), total("failed"))
        .first()
    )
    base_rate = F.lit((rejected_count + 1) / (labelled_count + 2))
    with_counts = join_skewed(lines, model["item_key"], ["item_key"], nulls_match=True)
    for feature in FEATURE_COLUMNS[1:]:
        with_counts = join_lookup(
            with_counts, model[feature], [feature], nulls_match=True
        )

    odds = _odds(
        _smoothed_rate("item_key", fallback=_smoothed_rate("shape", fallback=base_rate))
    )
    for feature in ("document_type", "order_length"):
        odds *= _odds(_smoothed_rate(feature, fallback=base_rate)) / _odds(base_rate)
    return with_counts.select(
        "sequence_no", "rejected", (1 - 1 / (1 + odds)).alias("risk")
    )


def _odds(rate: Column) -> Column:
    """Convert a rate to odds, clamping the denominator because ``1 - rate`` can round to zero."""
    return rate / F.greatest(1 - rate, F.lit(1e-12))


def _smoothed_rate(feature: str, fallback: Column) -> Column:
    rejected_count = F.zeroifnull(f"by_{feature}.failed")
    labelled_count = F.zeroifnull(f"by_{feature}.seen")
    return (rejected_count + fallback * PRIOR_LINES) / (labelled_count + PRIOR_LINES)
