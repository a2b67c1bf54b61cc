"""Gibbs sampling of the table count for each dish in a Chinese restaurant process.

Predictions depend only on the table counts, so these are sampled with the seating arrangement marginalised
out (Buntine and Hutter, 2012). If a new table has weight ``rate``, the arrangements of ``c`` customers at
``t`` tables have total weight ``S(c, t) * rate ** t``, where ``S`` is the generalised Stirling number.
"""

from __future__ import annotations

import numpy as np
from numpy.random import Generator

from ledgerflow.llm.arrays import find_runs

MAX_EXACT_CUSTOMERS = 256
_DISH_BATCH_SIZE = 4096


def sample_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray | float,
    discount: float,
    rng: Generator,
) -> np.ndarray:
    """Resample the table count for each dish. The count is deterministic for dishes with at most one customer."""
    table_counts = customer_counts.astype(np.int64)
    rates = np.maximum(np.broadcast_to(rates, len(customer_counts)), 1e-30)
    log_stirling = log_stirling_numbers(
        min(customer_counts.max(initial=1), MAX_EXACT_CUSTOMERS), discount
    )
    exact_indices = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
    )
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices].astype(np.int16), kind="stable")
    ]
    for start, length in zip(*find_runs(customer_counts[exact_indices])):
        count = customer_counts[exact_indices[start]]
        for dish_indices in np.array_split(
            exact_indices[start : start + length], length // _DISH_BATCH_SIZE + 1
        ):
            log_weights = log_stirling[count, 1 : count + 1, None] + np.outer(
                np.arange(count), np.log(rates[dish_indices])
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[dish_indices] = 1 + (
                cum_weights < rng.random(len(dish_indices)) * cum_weights[-1]
            ).sum(axis=0)
    is_large = customer_counts > MAX_EXACT_CUSTOMERS
    table_counts[is_large] = 1 + _sample_additional_tables(
        customer_counts[is_large] - 1, rates[is_large], discount, rng
    )
    return table_counts


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute ``log S(c, t)`` by recurrence: a customer opens a table or joins one with weight ``c - discount * t``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for count in range(1, max_customers):
        log_stirling[count + 1, 1 : count + 1] = log_stirling[
            count, 1 : count + 1
        ] + np.log(count - discount * np.arange(1, count + 1))
        log_stirling[count + 1, 1:] = np.logaddexp(
            log_stirling[count + 1, 1:], log_stirling[count, :-1]
        )
    return log_stirling


def _sample_additional_tables(
    extra_customers: np.ndarray, rates: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    """Sample the number of tables opened by customers after the first, using an approximation for large counts.

    This number is a sum of Bernoulli trials. It is drawn from a binomial distribution whose mean and variance come from
    the saddle point of the Stirling numbers' generating function, at a cost independent of ``extra_customers``.
    """
    low = np.full(len(extra_customers), -600.0)
    high = np.zeros(len(extra_customers))
    for _ in range(64):
        log_gap = (low + high) / 2
        below_target = (
            rates * -np.expm1(log_gap) * np.exp((discount - 1) * log_gap)
            < extra_customers
        )
        low = np.where(below_target, low, log_gap)
        high = np.where(below_target, log_gap, high)
    mean = rates / discount * -np.expm1(discount * low)
    trials = np.clip(
        np.ceil(mean**2 / extra_customers * (1 + (1 - discount) * np.expm1(-low))),
        1,
        extra_customers,
    )
    return rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
