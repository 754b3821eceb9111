"""Shared neural network layers. Each takes a step and an input, and returns its output and a backward function."""

import math
from collections.abc import Callable

import numpy as np

from showtide.functions.arrays import sigmoid
from showtide.models.network import Backward, Step

Layer = Callable[[Step, np.ndarray], tuple[np.ndarray, Backward]]


def sequential(*layers: Layer) -> Layer:
    """Build a layer that applies `layers` in order."""

    def forward(step: Step, x: np.ndarray) -> tuple[np.ndarray, Backward]:
        backward_fns = []
        for layer in layers:
            x, backward_fn = layer(step, x)
            backward_fns.append(backward_fn)

        def backward(gradient: np.ndarray) -> np.ndarray:
            for backward_fn in reversed(backward_fns):
                gradient = backward_fn(gradient)
            return gradient

        return x, backward

    return forward


def residual(*layers: Layer) -> Layer:
    """Build a residual block that adds its input to the output of `layers`."""

    def forward(step: Step, x: np.ndarray) -> tuple[np.ndarray, Backward]:
        outputs, backward_fn = sequential(*layers)(step, x)
        return x + outputs, lambda gradient: gradient + backward_fn(gradient)

    return forward


def dense(name: str) -> Layer:
    """Build a fully connected layer. Its weight matrix has one row per input feature and a final row for the bias."""

    def forward(step: Step, x: np.ndarray) -> tuple[np.ndarray, Backward]:
        weights, weights_backward = step.weight(name)
        inputs = x.reshape(-1, x.shape[-1])

        def backward(gradient: np.ndarray) -> np.ndarray:
            grad_outputs = gradient.reshape(len(inputs), -1)
            grad_weights = np.empty(weights.shape, np.result_type(inputs, grad_outputs))
            np.matmul(inputs.T, grad_outputs, out=grad_weights[:-1])
            grad_weights[-1] = grad_outputs.sum(axis=0)
            weights_backward(grad_weights)

            # A single output needs no reduction, and np.matmul would take a slow path.
            product = np.multiply if weights.shape[1] == 1 else np.matmul
            return product(grad_outputs, weights[:-1].T).reshape(x.shape)

        outputs = inputs @ weights[:-1]
        outputs += weights[-1]
        return outputs.reshape(*x.shape[:-1], -1), backward

    return forward


def relu(step: Step, x: np.ndarray) -> tuple[np.ndarray, Backward]:
    return np.maximum(x, 0), lambda gradient: gradient * (x > 0)


def tanh(step: Step, x: np.ndarray) -> tuple[np.ndarray, Backward]:
    y = np.tanh(x)
    return y, lambda gradient: gradient * (1 - y * y)


def bernoulli_mask(
    rng: np.random.Generator, count: int, threshold: float
) -> np.ndarray:
    """Compute `rng.random(count, np.float32) >= threshold` from raw bits, skipping most float conversions.

    Assumes NumPy's default generator, where a float32 is the top 24 bits of one half of a 64-bit draw. The generator
    buffers the unused half, so unaligned values at either end are drawn through `rng.random`.
    """
    num_buffered = min(rng.bit_generator.state["has_uint32"], count)
    num_pairs, remainder = divmod(count - num_buffered, 2)
    head = rng.random(num_buffered, np.float32) >= threshold
    raw_bits = (
        rng.bit_generator.random_raw(num_pairs).astype("<u8", copy=False).view("<u4")
    )
    tail = rng.random(remainder, np.float32) >= threshold
    return np.concatenate(
        [head, raw_bits >= math.ceil(float(np.float32(threshold)) * 2**24) << 8, tail]
    )


def dropout(rate: float) -> Layer:
    """Build a dropout layer that, during training, zeroes values with probability `rate` and rescales the rest."""

    def forward(step: Step, x: np.ndarray) -> tuple[np.ndarray, Backward]:
        if step.rng is None:
            return x, lambda gradient: gradient
        keep_mask = (
            bernoulli_mask(step.rng, x.size, rate).reshape(x.shape).astype(x.dtype)
        )
        keep_mask *= 1 / (1 - rate)
        return x * keep_mask, lambda gradient: gradient * keep_mask

    return forward


def normalize(step: Step, x: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Apply RMS normalisation, scaling each vector to a root mean square of 1."""
    y = x * x
    scale = (y.sum(axis=-1, keepdims=True) / x.shape[-1] + 1e-6) ** -0.5
    np.multiply(x, scale, out=y)

    def backward(gradient: np.ndarray) -> np.ndarray:
        grad_x = gradient * y
        np.multiply(y, grad_x.sum(axis=-1, keepdims=True) / -y.shape[-1], out=grad_x)
        grad_x += gradient
        grad_x *= scale
        return grad_x

    return y, backward


def softmax(step: Step, x: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Apply softmax along the last axis."""
    y = x - x.max(axis=-1, keepdims=True)
    np.exp(y, out=y)
    y /= y.sum(axis=-1, keepdims=True)

    def backward(gradient: np.ndarray) -> np.ndarray:
        grad_x = gradient * y
        np.subtract(gradient, grad_x.sum(axis=-1, keepdims=True), out=grad_x)
        grad_x *= y
        return grad_x

    return y, backward


def pool(vectors: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Compute the weighted sum of each example's vectors."""
    weights = weights.astype(vectors.dtype)
    return (weights[:, None, :] @ vectors)[:, 0], lambda gradient: weights[
        :, :, None
    ] * gradient[:, None, :]


def sampled_softmax(
    queries: np.ndarray,
    targets: np.ndarray,
    mask: np.ndarray,
    sampled: np.ndarray,
    sample_weight: float,
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean sampled softmax loss and its gradients with respect to `queries`, `targets` and `sampled`.

    `targets` has one vector per query and entry of `mask`. The softmax denominator is estimated from `sampled`, a
    uniform sample with each row weighted by `sample_weight`, so the cost is independent of the catalogue size.
    """
    logits = queries @ sampled.T
    max_logit = logits.max(axis=1, keepdims=True)
    logits -= max_logit
    exp_logits = np.exp(logits, out=logits)
    sum_exp = exp_logits.sum(axis=1, keepdims=True)
    margin = (
        max_logit
        + np.log(sum_exp)
        + math.log(sample_weight)
        - np.einsum("qtd,qd->qt", targets, queries)
    )
    weight = (mask / max(mask.sum(), 1)).astype(queries.dtype)
    grad_margin = sigmoid(margin) * weight
    grad_logits = exp_logits * (grad_margin.sum(axis=1, keepdims=True) / sum_exp)
    grad_queries = grad_logits @ sampled - np.einsum("qt,qtd->qd", grad_margin, targets)
    loss = float((np.logaddexp(0, margin) * weight).sum())
    return (
        loss,
        grad_queries,
        -grad_margin[:, :, None] * queries[:, None, :],
        grad_logits.T @ queries,
    )


def logistic_loss(
    logits: np.ndarray, labels: np.ndarray | int, weight: np.ndarray | float
) -> tuple[float, np.ndarray]:
    """Return the weighted sum of binary cross-entropy losses and its gradient with respect to `logits`."""
    loss = (np.logaddexp(0, logits) - labels * logits) * weight
    return float(loss.sum()), ((sigmoid(logits) - labels) * weight).astype(logits.dtype)
