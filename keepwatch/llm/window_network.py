"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one tanh layer. The output is a two-level hierarchical softmax, first over
frequency-based token classes and then within the class, so it is exactly normalised at a fraction of the usual cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import isqrt, prod
from typing import NamedTuple

import numpy as np

from keepwatch.llm.arrays import lengths_to_offsets

# Sized so that the arrays for one scoring batch, or one weight update, fit in the CPU cache.
_SCORING_BATCH_SIZE = 2048
_WEIGHTS_PER_STEP = 1 << 15
# Matrix multiplications with this many rows are small enough to run without copying their operands first.
_TILE_ROWS = 128
# If a softmax denominator is outside this range, subtract the max logit and recompute to avoid overflow or underflow.
_LEAST_TOTAL, _GREATEST_TOTAL = 1e-20, 1e20

# Called with a slice into the flat weights and the matching gradient, which it may overwrite.
_GradientCallback = Callable[[slice, np.ndarray], None]


class Layers(NamedTuple):
    """Per-layer views of the flat weight array. The last hidden unit is fixed at 1 to provide the output biases.

    ``tokens`` holds one output layer per class. Each of these, like ``classes``, has one row per hidden unit.
    """

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    tokens: Sequence[np.ndarray]


def _split_into_tiles(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix[None]
        if len(matrix) % _TILE_ROWS
        else matrix.reshape(-1, _TILE_ROWS, matrix.shape[1])
    )


def _tiled_matmul(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """Compute ``inputs @ layer`` in tiles."""
    return (_split_into_tiles(inputs) @ np.ascontiguousarray(layer)).reshape(
        len(inputs), layer.shape[1]
    )


def _tiled_transpose_matmul(inputs: np.ndarray, output_grad: np.ndarray) -> np.ndarray:
    """Compute ``inputs.T @ output_grad`` in tiles."""
    return (_split_into_tiles(inputs).mT @ _split_into_tiles(output_grad)).sum(axis=0)


def _in_stable_range(totals: np.ndarray) -> bool:
    return (
        _LEAST_TOTAL < totals.min(initial=1) and totals.max(initial=1) < _GREATEST_TOTAL
    )


def _softmax_terms(
    hidden: np.ndarray, layer: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's unnormalised softmax, its denominator and the target logit for an output layer."""
    for subtract_max in (False, True):
        logits = _tiled_matmul(hidden, layer)
        if subtract_max:
            logits -= logits.max(axis=1, keepdims=True)
        target_logits = logits.take(np.arange(0, logits.size, layer.shape[1]) + targets)
        totals = np.exp(logits, out=logits) @ np.ones(layer.shape[1], logits.dtype)
        if _in_stable_range(totals):
            break
    return logits, totals, target_logits


def _log_softmax(
    hidden: np.ndarray, layer: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-probability of each row's target column in an output layer."""
    _, totals, target_logits = _softmax_terms(hidden, layer, targets)
    return np.minimum(target_logits - np.log(totals), 0)


def _softmax_gradient(
    hidden: np.ndarray, layer: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the gradient of ``-_log_softmax`` with respect to the logits."""
    logit_grad, totals, _ = _softmax_terms(hidden, layer, targets)
    logit_grad *= (1 / totals)[:, None]
    logit_grad[np.arange(len(targets)), targets] -= 1
    return logit_grad


def _sum_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by id and return the distinct ids with the sum of each group."""
    id_to_index = np.bincount(ids)
    distinct_ids = np.flatnonzero(id_to_index > 0)
    id_to_index[distinct_ids] = np.arange(len(distinct_ids))
    # View adjacent floats as one complex number to add two values per operation.
    addends = (
        rows if rows.shape[1] % 2 else rows.view(np.result_type(rows, np.complex64))
    )
    sums = np.zeros((len(distinct_ids), addends.shape[1]), addends.dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(id_to_index.take(ids), axis=0)
    )
    np.add.at(sums.reshape(-1), flat_indices.ravel(), addends.ravel())
    return distinct_ids, sums.view(rows.dtype)


def _adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    """Update the weights and the squared-gradient accumulator in place. Overwrites ``gradient``."""
    scale = np.square(gradient)
    accumulator += scale
    gradient /= np.sqrt(accumulator, out=scale)
    gradient *= np.float32(learning_rate)
    weights -= gradient


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. A window is a row of token ids: the masked token, then ``2 * radius`` context tokens.

    The id following the last token id is the padding id, used for positions beyond either end of the text.
    """

    class_starts: np.ndarray
    radius: int
    embedding_size: int
    hidden_size: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, radius: int, embedding_size: int, hidden_size: int
    ) -> "WindowNetwork":
        """Build a network whose classes are balanced by the sum of the square roots of their token counts."""
        mass = np.cumsum(np.sqrt(counts))
        starts = np.searchsorted(
            mass, np.linspace(0, mass[-1], isqrt(len(counts)) // 2 + 1, endpoint=False)
        )
        return cls(
            np.unique([*starts, len(counts)]), radius, embedding_size, hidden_size
        )

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        vocab_size = int(self.class_starts[-1])
        hidden_size = self.hidden_size
        return [
            (vocab_size + 1, self.embedding_size),
            (2 * self.radius * self.embedding_size, hidden_size),
            (hidden_size,),
            (hidden_size, len(self.class_starts) - 1),
            *[
                (hidden_size, class_size)
                for class_size in np.diff(self.class_starts).tolist()
            ],
        ]

    @cached_property
    def _layer_ends(self) -> list[int]:
        return np.cumsum([prod(shape) for shape in self._shapes]).tolist()

    @cached_property
    def _class_of_token(self) -> np.ndarray:
        return np.arange(len(self.class_starts) - 1).repeat(np.diff(self.class_starts))

    @cached_property
    def _class_groups(self) -> list[slice]:
        """Slices of consecutive classes whose output layers total about ``_WEIGHTS_PER_STEP`` weights."""
        _, starts = np.unique(
            self.class_starts[:-1] * self.hidden_size // _WEIGHTS_PER_STEP,
            return_index=True,
        )
        return [
            slice(*bounds)
            for bounds in pairwise([*starts.tolist(), len(self.class_starts) - 1])
        ]

    def layers(self, weights: np.ndarray) -> Layers:
        """Split the flat ``weights`` array into per-layer views."""
        specs = zip(pairwise([0, *self._layer_ends]), self._shapes, strict=True)
        embeddings, hidden, bias, classes, *tokens = (
            weights[slice(*bounds)].reshape(shape) for bounds, shape in specs
        )
        return Layers(embeddings, hidden, bias, classes, tokens)

    def initial_weights(self, counts: np.ndarray) -> np.ndarray:
        """Return initial weights that predict the unigram distribution of ``counts`` for any context."""
        weights = np.zeros(self._layer_ends[-1], np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(0)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        layers.classes[-1] = np.log(np.add.reduceat(counts, self.class_starts[:-1]))
        for layer, token_counts in zip(
            layers.tokens, np.split(counts, self.class_starts[1:-1]), strict=True
        ):
            layer[-1] = np.log(token_counts)
        return weights

    @np.errstate(over="ignore", invalid="ignore")
    def log_probabilities(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each window's masked token."""
        layers = self.layers(weights)
        result = np.empty(len(windows), weights.dtype)
        order = np.argsort(windows[:, 0], kind="stable")
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            batch_indices = order[start : start + _SCORING_BATCH_SIZE]
            classes, targets, _, hidden = self._forward(
                layers, windows.take(batch_indices, axis=0)
            )
            scores = _log_softmax(hidden, layers.classes, classes)
            class_offsets = self._runs(classes)
            for class_id in range(classes[0], classes[-1] + 1):
                class_rows = slice(class_offsets[class_id], class_offsets[class_id + 1])
                scores[class_rows] += _log_softmax(
                    hidden[class_rows], layers.tokens[class_id], targets[class_rows]
                )
            result[batch_indices] = scores
        return result

    def gradient(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over the windows."""
        gradient = np.zeros_like(weights)
        context_ids, embedding_grad = self._backward(
            self.layers(weights), windows, gradient.__setitem__
        )
        self.layers(gradient).embeddings[context_ids] = embedding_grad
        return gradient

    def trained(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        learning_rate: float,
        batch_size: int,
    ) -> np.ndarray:
        """Return new weights after one AdaGrad epoch over the deterministically shuffled windows.

        Each step updates only the embeddings used in its batch, since the others have zero gradient.
        """
        weights, accumulator = weights.copy(), np.ones_like(weights)
        layers = self.layers(weights)
        tables = layers.embeddings, self.layers(accumulator).embeddings
        row_dtype = np.dtype((np.void, layers.embeddings[0].nbytes))

        def apply_gradient(span: slice, gradient: np.ndarray) -> None:
            _adagrad_step(weights[span], accumulator[span], gradient, learning_rate)

        shuffled = windows.take(
            np.random.default_rng(len(windows)).permutation(len(windows)), axis=0
        )
        for start in range(0, len(windows), batch_size):
            context_ids, embedding_grad = self._backward(
                layers, shuffled[start : start + batch_size], apply_gradient
            )
            active_rows = [table.take(context_ids, axis=0) for table in tables]
            _adagrad_step(*active_rows, embedding_grad, learning_rate)
            for table, rows in zip(tables, active_rows, strict=True):
                table.view(row_dtype).put(context_ids, rows.view(row_dtype))
        return weights

    def _forward(self, layers: Layers, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each window's target class, target index within that class, inputs and hidden activations."""
        inputs = layers.embeddings.take(windows[:, 1:], axis=0).reshape(
            len(windows), -1
        )
        hidden = _tiled_matmul(inputs, layers.hidden)
        hidden += layers.hidden_bias
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        classes = self._class_of_token.take(windows[:, 0])
        return classes, windows[:, 0] - self.class_starts.take(classes), inputs, hidden

    @np.errstate(over="ignore", invalid="ignore")
    def _backward(
        self, layers: Layers, windows: np.ndarray, emit: _GradientCallback
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate and return the distinct context token ids with their embedding gradients.

        The other layers' gradients are passed to ``emit`` in chunks, each only after the last read of its weights.
        """
        windows = windows.take(np.argsort(windows[:, 0], kind="stable"), axis=0)
        classes, targets, inputs, hidden = self._forward(layers, windows)

        logit_grad = _softmax_gradient(hidden, layers.classes, classes)
        class_grad = _tiled_transpose_matmul(hidden, logit_grad)
        delta = _tiled_matmul(logit_grad, layers.classes.T)
        delta += self._back_through_tokens(layers, classes, targets, hidden, emit)

        delta *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        gradients = (
            _tiled_transpose_matmul(inputs, delta),
            np.ones(len(delta), delta.dtype) @ delta,
            class_grad,
        )
        context_grad = _tiled_matmul(delta, layers.hidden.T).reshape(
            -1, self.embedding_size
        )
        emit(
            slice(layers.embeddings.size, self._layer_ends[len(gradients)]),
            np.concatenate(gradients, axis=None),
        )
        return _sum_by_id(windows[:, 1:].astype(np.intp).ravel(), context_grad)

    def _back_through_tokens(
        self,
        layers: Layers,
        classes: np.ndarray,
        targets: np.ndarray,
        hidden: np.ndarray,
        emit: _GradientCallback,
    ) -> np.ndarray:
        """Pass the gradient of ``layers.tokens`` to ``emit`` and return the gradient of the hidden activations.

        The logits of all windows share one flat array, since one large softmax is cheaper than a small one per class.
        """
        class_sizes = np.diff(self.class_starts).take(classes)
        class_offsets = self._runs(classes)
        offsets = lengths_to_offsets(class_sizes)
        hidden_grad = np.empty_like(hidden)
        starts, logits = offsets[:-1], np.empty(offsets[-1], hidden.dtype)
        spans = zip(
            layers.tokens,
            pairwise(class_offsets),
            pairwise(offsets[class_offsets].tolist()),
            strict=True,
        )
        blocks = [
            (
                layer,
                hidden[first:last],
                hidden_grad[first:last],
                logits[start:end].reshape(-1, layer.shape[1]),
            )
            for layer, (first, last), (start, end) in spans
        ]
        for subtract_max in (False, True):
            for layer, block_hidden, _, block in blocks:
                block_hidden.dot(layer, block)
            if subtract_max:
                logits -= np.maximum.reduceat(logits, starts).repeat(class_sizes)
            totals = np.add.reduceat(np.exp(logits, out=logits), starts)
            if _in_stable_range(totals):
                break

        # Update in place so that the block views hold the logit gradients.
        logits *= (1 / totals).repeat(class_sizes)
        logits[starts + targets] -= 1
        weight_starts = self._layer_ends[-len(class_offsets) :]
        for group in self._class_groups:
            span = slice(weight_starts[group.start], weight_starts[group.stop])
            offset = 0
            gradient = np.empty(span.stop - span.start, hidden.dtype)
            for layer, block_hidden, block_hidden_grad, block in blocks[group]:
                block.dot(layer.T, block_hidden_grad)
                block_hidden.T.dot(
                    block, gradient[offset : offset + layer.size].reshape(layer.shape)
                )
                offset += layer.size
            emit(span, gradient)
        return hidden_grad

    def _runs(self, classes: np.ndarray) -> list[int]:
        """Return the start offset of each class in the sorted ``classes``, followed by the final end offset."""
        return np.searchsorted(classes, np.arange(len(self.class_starts))).tolist()
