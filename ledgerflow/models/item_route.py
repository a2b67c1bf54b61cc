"""Predict an item's business line from its description and code tokens using naive Bayes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.accounts import BUSINESS_LINE
from ledgerflow.functions.amounts import argmax_label, deterministic_sum
from ledgerflow.operators.accounting import item_cost_segments
from ledgerflow.operators.lookup import join_skewed

OTHER_ROUTE = "other"

# Pseudo-count of items used to smooth each word's route distribution towards the overall distribution.
PRIOR_ITEMS = 20


def route_labels(settings: Settings) -> list[str]:
    return [*settings.routes, OTHER_ROUTE]


def build_item_features(
    catalog: DataFrame, cost_accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per item with its ``words``, and its ``known_route`` if it has a cost account.

    For an item with multiple catalogue rows, words are collected from all descriptions and codes.
    """
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "description", "item_code")), F.lit(r"\p{L}+"), 0
    )
    words_by_item = catalog.select(
        "inventory_item_id", F.explode_outer(words).alias("word")
    ).groupBy("inventory_item_id")
    items = words_by_item.agg(F.sort_array(F.collect_set("word")).alias("words"))
    route = F.when(
        F.col(BUSINESS_LINE).isin(list(settings.routes)), F.col(BUSINESS_LINE)
    ).otherwise(OTHER_ROUTE)
    return item_cost_segments(items, cost_accounts).select(
        "inventory_item_id",
        F.when(F.col("has_cost_account"), route).alias("known_route"),
        "words",
    )


def classify_items(
    training_items: DataFrame, items: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Train on ``training_items`` and return the most likely route and its probability for each of ``items``."""
    label_conditions = [F.col("known_route") == label for label in labels]
    label_counts = training_items.agg(*map(F.count_if, label_conditions)).first()
    priors = [(count + 1) / (sum(label_counts) + len(labels)) for count in label_counts]

    word_log_lifts = (
        training_items.select("known_route", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                F.log(
                    (F.count_if(has_label) / prior + PRIOR_ITEMS)
                    / (F.count("*") + PRIOR_ITEMS)
                ).alias(f"lift{n}")
                for n, (has_label, prior) in enumerate(zip(label_conditions, priors))
            )
        )
    )
    words = items.select(
        "inventory_item_id", "known_route", F.explode_outer("words").alias("word")
    )
    log_scores = [
        deterministic_sum(f"lift{n}") + F.log(F.lit(prior))
        for n, prior in enumerate(priors)
    ]
    scored = (
        join_skewed(words, word_log_lifts, ["word"])
        .groupBy("inventory_item_id", "known_route")
        .agg(F.array(*log_scores).alias("scores"))
    )
    return scored.select(
        "inventory_item_id",
        "known_route",
        argmax_label("scores", labels).alias("suggested_route"),
        F.expr(
            "1 / aggregate(scores, 0D, (sum, score) -> sum + exp(score - array_max(scores))) AS confidence"
        ),
    )
