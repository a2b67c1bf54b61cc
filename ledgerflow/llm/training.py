"""Shared classifier training utilities: bounded, deterministic sampling and a quasi-Newton optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import bounded_sample, select_texts
from ledgerflow.llm.tasks import broadcast_if_small, checkpoint_to_storage

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents with their ``label`` (0 or 1) from ``labels`` (``doc_id``, ``label``).

    Null ids, null labels and ids with conflicting labels are dropped. Rows are deduplicated by ``doc_id``.
    """
    labels_by_doc = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
    )
    consistent_labels = labels_by_doc.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    ).filter("label = highest")
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).select("doc_id", "label")
    sampled_labels = broadcast_if_small(
        bounded_sample(checkpoint_to_storage(matched_labels), max_rows), max_rows
    )
    return (
        select_texts(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective,
    n_weights: int,
    l1: np.ndarray | float = 0.0,
    iterations: int = 200,
) -> np.ndarray:
    """Return the weights that minimise a smooth convex objective plus an L1 penalty of strength ``l1``.

    ``objective`` returns its value and gradient. Uses OWL-QN (Andrew and Gao, ICML 2007), an L-BFGS variant that
    constrains penalised weights to one orthant per step, which sets uninformative weights to exactly zero.
    """
    weights = np.zeros(n_weights)
    l1 = np.broadcast_to(l1, n_weights)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(iterations):
        soft_thresholded = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            weights == 0, soft_thresholded, gradient + l1 * np.sign(weights)
        )
        orthant = np.where(weights == 0, -np.sign(pseudo_gradient), np.sign(weights))
        direction = -_newton_step(pseudo_gradient, history)
        for step_size in 0.5 ** np.arange(30):
            trial_weights = weights + step_size * direction
            trial_weights[(l1 > 0) & (np.sign(trial_weights) != orthant)] = 0
            trial_loss, trial_gradient = objective(trial_weights)
            trial_loss += l1 @ np.abs(trial_weights)
            if trial_loss <= loss + 1e-4 * min(
                pseudo_gradient @ (trial_weights - weights), 0
            ):
                break
        if loss - trial_loss <= 1e-7 * max(abs(loss), 1):
            break
        if (trial_weights - weights) @ (trial_gradient - gradient) > 0:
            history.append((trial_weights - weights, trial_gradient - gradient))
        weights = trial_weights
        loss = trial_loss
        gradient = trial_gradient
    return weights


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = gradient.copy(), []
    for weight_delta, gradient_delta in reversed(history):
        alphas.append(weight_delta @ step / (weight_delta @ gradient_delta))
        step -= alphas[-1] * gradient_delta
    weight_delta, gradient_delta = history[-1]
    step *= weight_delta @ gradient_delta / (gradient_delta @ gradient_delta)
    for (weight_delta, gradient_delta), alpha in zip(history, reversed(alphas)):
        step += weight_delta * (
            alpha - gradient_delta @ step / (weight_delta @ gradient_delta)
        )
    return step
