"""Forward passes, backpropagation and gradient updates that each task runs on its local rows.

``category_ids`` has one column per categorical feature and ``numeric_features`` has one per numeric
feature. Both have one row per flight.
"""

from collections.abc import Callable, Iterable

import numpy as np

from blocktime.models.model import Model
from blocktime.operators.evaluation import PROBABILITY_CLIP

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-7

# Rows per forward pass, small enough for the activations to fit in the CPU cache.
_TILE_ROWS = 1024


def _deterministic_matmul(inputs: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Multiply matrices so that, unlike with BLAS, results are bitwise independent of the batch."""
    # The innermost loop follows the kernel's memory layout and is fastest along its longer axis.
    layout = "F" if kernel.shape[0] > kernel.shape[1] else "C"
    return np.einsum("ni,ij->nj", inputs, np.asarray(kernel, order=layout))


def _forward(
    model: Model,
    category_ids: np.ndarray,
    numeric_features: np.ndarray,
    matmul: Callable = np.matmul,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run a forward pass and return each layer's input and the output probabilities."""
    embeddings = [
        table.take(ids, axis=0) * (ids >= 0)[:, None]
        for table, ids in zip(model.vectors, category_ids.T)
    ]
    inputs = [
        np.ascontiguousarray(np.concatenate([*embeddings, numeric_features], axis=1))
    ]
    for kernel, bias in model.layers[:-1]:
        hidden = matmul(inputs[-1], kernel)
        hidden += bias
        inputs.append(np.maximum(hidden, 0, out=hidden))
    kernel, bias = model.layers[-1]
    with np.errstate(over="ignore"):
        return inputs, 1 / (1 + np.exp(-(matmul(inputs[-1], kernel) + bias)[:, 0]))


def predict(
    model: Model,
    category_ids: np.ndarray,
    numeric_features: np.ndarray,
    repeatable: bool = True,
) -> np.ndarray:
    """Predict on-time probabilities. If ``repeatable``, equal rows get bit-identical results."""
    matmul = _deterministic_matmul if repeatable else np.matmul
    probability = np.empty(len(numeric_features))
    for start in range(0, len(numeric_features), _TILE_ROWS):
        tile = slice(start, start + _TILE_ROWS)
        _, probability[tile] = _forward(
            model, category_ids[tile], numeric_features[tile], matmul
        )
    return probability


def compute_metric_sums(
    model: Model,
    category_ids: np.ndarray,
    numeric_features: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the total cross-entropy, number of correct predictions and total squared error."""
    probability = predict(model, category_ids, numeric_features, repeatable=False)
    clipped = probability.clip(PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    return np.array(
        [
            -np.log(np.where(labels == 1, clipped, 1 - clipped)).sum(),
            ((probability > 0.5) == (labels == 1)).sum(),
            np.square(probability - labels).sum(),
        ]
    )


def fill_gradient(
    gradient: Model,
    model: Model,
    category_ids: np.ndarray,
    numeric_features: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Backpropagate the mean cross-entropy loss, overwriting ``gradient`` in place."""
    inputs, probability = _forward(model, category_ids, numeric_features)
    delta = ((probability - labels) / len(labels))[:, None]
    for layer_index in reversed(range(len(model.layers))):
        kernel_gradient, bias_gradient = gradient.layers[layer_index]
        np.matmul(inputs[layer_index].T, delta, out=kernel_gradient)
        delta.sum(axis=0, out=bias_gradient)
        delta = delta @ model.layers[layer_index][0].T
        if layer_index:
            delta *= inputs[layer_index] > 0
    for table, ids in zip(gradient.vectors, category_ids.T):
        embedding_delta = delta[:, : table.shape[1]]
        delta = delta[:, table.shape[1] :]
        table.fill(0)
        np.add.at(table, ids, embedding_delta * (ids >= 0)[:, None])


def adam_steps(
    model: Model,
    moments: np.ndarray,
    steps: int,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    rate: float,
) -> tuple[Model, np.ndarray, int]:
    """Take one Adam step per batch (Kingma and Ba, 2015), resuming from step count ``steps``.

    ``moments`` holds the moving averages of the gradient and the squared gradient. Returns the
    updated model, moments and step count.
    """
    weights = model.parameters()
    moments = moments.copy()
    momentum, variance = moments
    flat_gradient = np.zeros_like(weights)
    model, gradient = model.with_parameters(weights), model.with_parameters(
        flat_gradient
    )
    for batch in batches:
        steps += 1
        fill_gradient(gradient, model, *batch)
        momentum += (1 - _MOMENTUM_DECAY) * (flat_gradient - momentum)
        variance += (1 - _VARIANCE_DECAY) * (flat_gradient * flat_gradient - variance)
        bias_correction = (1 - _VARIANCE_DECAY**steps) ** 0.5 / (
            1 - _MOMENTUM_DECAY**steps
        )
        weights -= rate * bias_correction * momentum / (np.sqrt(variance) + _EPSILON)
    return model, moments, steps
