"""Shared classifier training utilities: bounded sampling of labelled texts and L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from textkin.llm.batches import sanitize_text
from textkin.storage import stored


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``text, label`` for up to ``max_documents`` documents with a ``doc_id, label`` row.

    Documents are sampled by a hash of the id, so the sample is deterministic and only sampled texts
    are shuffled. Labels other than 0 and 1 are ignored. Rows are deduplicated by id and by text,
    keeping the maximum label, so that a large group of duplicates does not dominate training.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").try_cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(
        sampled_labels.hint("broadcast"), "doc_id"
    )
    return stored(
        texts.groupBy(sanitize_text(col("text")).alias("text")).agg(
            F.max("label").alias("label")
        )
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int = 300,
) -> np.ndarray:
    """Find the argmin of a convex objective that returns its value and gradient, using L-BFGS."""
    x = np.zeros(n_params)
    value, gradient = objective(x)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        direction = -_newton_step(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        improvement = value - new_value
        x = x + delta_x
        value = new_value
        gradient = new_gradient
        if improvement <= 1e-8 * max(1.0, abs(value)):
            break
    return x


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    step, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step
