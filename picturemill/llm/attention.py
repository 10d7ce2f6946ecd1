"""Single-layer causal self-attention with a hierarchical softmax, including backpropagation, in NumPy.

Each text is split into blocks of ``stride`` tokens. A window spans two blocks and predicts the second, so windows
overlap by half and every token is predicted exactly once, from more than ``stride`` tokens of context.

The output is a class, predicted bit by bit as a path through a binary tree. Each frequent id has its own class.
Rare ids share a class and split its probability in proportion to their counts, so the distribution over ids is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from picturemill.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs

_PADDING = -1
_SCORING_STEP = 1 << 16
_TILE_SIZE = 32
# Logits are clipped to this magnitude so that their exponentials fit in float32.
_LOGIT_LIMIT = 30

# Sparse gradient: the parameter's row indices that a step updates, and the gradient for those rows.
Gradient = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters: embedding dimension, stride (half the window length) and class tree depth."""

    width: int = 16
    stride: int = 8
    depth: int = 11


class AttentionNetwork:
    """Language model over token ids with the given ``counts``. The last id serves as both EOS and BOS token.

    All weights are stored in one flat vector that is passed to the methods.
    """

    def __init__(self, architecture: Architecture, counts: np.ndarray):
        width = architecture.width
        self.stride = architecture.stride
        n_classes = 1 << architecture.depth
        # Embeddings, query-key and value projections, relative position bias, and each tree node's weights and bias.
        self.shapes = [
            (len(counts), width),
            (2, width, width),
            (2 * self.stride,),
            (n_classes, width + 1),
        ]
        self.end = len(counts) - 1
        # 7/8 of the classes hold one id each. The remaining ids are bucketed by cumulative mass, in id order.
        mass = counts + 0.1
        n_shared = max(1, n_classes // 8)
        frequent_ids = np.sort(np.argsort(-mass, kind="stable")[: n_classes - n_shared])
        rare_mass = mass.copy()
        rare_mass[frequent_ids] = 0
        self.classes = (
            (np.cumsum(rare_mass) - rare_mass) / (rare_mass.sum() + 1) * n_shared
        ).astype(np.int16)
        self.classes[frequent_ids] = n_shared + np.arange(len(frequent_ids))
        self.class_mass = np.bincount(self.classes, mass, n_classes) + 1e-9
        self.log_shares = np.log(mass / self.class_mass[self.classes])

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into one view per parameter."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, ends[:-1]), self.shapes)
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return weights that make the network ignore its context and predict the smoothed unigram distribution."""
        weights = np.zeros(sum(map(math.prod, self.shapes)), np.float32)
        embeddings, projections, position_bias, nodes = self.split(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        projections[:] = rng.normal(
            0, 0.5 / math.sqrt(projections.shape[1]), projections.shape
        )
        # Initially attend most to nearby tokens, except the current one, which the residual connection already covers.
        position_bias[:] = -np.log([len(position_bias), *range(1, len(position_bias))])
        mass = self.class_mass
        while len(mass) > 1:
            nodes[len(mass) // 2 : len(mass), -1] = np.log(mass[1::2] / mass[::2])
            mass = mass[::2] + mass[1::2]
        return weights

    def steps(
        self, ids: np.ndarray, offsets: np.ndarray, batch_size: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the texts' input ids and target classes in equal mini-batches of about ``batch_size`` targets.

        Each batch's inputs start one block before its targets. Texts are separated by a block of padding.
        """
        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets((lengths // self.stride + 2) * self.stride)
        padded_starts = padded_offsets[:-1] + self.stride
        inputs = np.full(padded_offsets[-1], self.end)
        targets = np.full(padded_offsets[-1], _PADDING, np.int16)
        classes = self.classes.take(ids)
        for dst, src, length in zip(
            padded_starts.tolist(), offsets.tolist(), lengths.tolist()
        ):
            inputs[dst + 1 : dst + 1 + length] = ids[src : src + length]
            targets[dst : dst + length] = classes[src : src + length]
        targets[padded_starts + lengths] = self.classes[self.end]
        batch_size = (
            math.ceil(
                len(inputs) / max(1, round(len(inputs) / batch_size)) / self.stride
            )
            * self.stride
        )
        for start in range(self.stride, len(inputs), batch_size):
            yield inputs[start - self.stride : start + batch_size], targets[
                start : start + batch_size
            ]

    def _forward(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[_Attention, _HierarchicalSoftmax]:
        embeddings, projections, position_bias, nodes = self.split(weights)
        attention = _Attention(
            embeddings.take(inputs, axis=0), projections, position_bias
        )
        return attention, _HierarchicalSoftmax(attention.output, targets, nodes)

    def log_probabilities(
        self, weights: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of every token in each text, followed by that of its EOS token."""
        class_log_probs = []
        for inputs, targets in self.steps(ids, offsets, _SCORING_STEP):
            batch_log_probs = self._forward(weights, inputs, targets)[
                1
            ].log_probabilities()
            class_log_probs.append(batch_log_probs[targets != _PADDING])
        return np.concatenate(class_log_probs) + self.log_shares.take(
            np.insert(ids, offsets[1:], self.end)
        )

    def log10_likelihoods(
        self, weights: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return sum_runs(
            self.log_probabilities(weights, ids, offsets),
            offsets + np.arange(len(offsets)),
        ) / math.log(10)

    def gradients(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> list[Gradient]:
        """Compute the gradient of one mini-batch's log-likelihood with respect to each parameter."""
        attention, softmax = self._forward(weights, inputs, targets)
        grad_output, grad_nodes = softmax.backward()
        grad_input, grad_projections, grad_bias = attention.backward(grad_output)
        dense_grads = [
            (np.arange(len(grad)), grad) for grad in (grad_projections, grad_bias)
        ]
        return [_sum_by_row(inputs, grad_input), *dense_grads, grad_nodes]

    def learn(
        self,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply one AdaGrad update in place. ``state`` has two rows: weights and accumulated squared gradients."""
        grads = self.gradients(state[0], inputs, targets)
        for param, accumulator, (rows, grad) in zip(*map(self.split, state), grads):
            accumulator[rows] = sum_squares = (
                accumulator.take(rows, axis=0) + grad * grad
            )
            param[rows] = param.take(rows, axis=0) + learning_rate * grad / np.sqrt(
                sum_squares + 1
            )


class _Attention:
    """Masked attention with a residual connection, computed for all windows of a mini-batch in one batched matmul.

    With a single head, only the product of the query and key projections matters, and the value projection commutes
    with the weighted sum, so the input windows serve as both keys and values.
    """

    def __init__(
        self, embeddings: np.ndarray, projections: np.ndarray, position_bias: np.ndarray
    ):
        window_size = len(position_bias)
        width = embeddings.shape[1]
        self.stride = window_size // 2
        self.query_key_map, self.value_map = projections
        self.own = embeddings[self.stride :]
        self.windows = np.lib.stride_tricks.sliding_window_view(
            embeddings, (window_size, width)
        )[:: self.stride, 0]
        self.queries = (self.own @ self.query_key_map).reshape(-1, self.stride, width)
        self.distances = np.arange(self.stride, window_size)[:, None] - np.arange(
            window_size
        )
        causal_mask = self.distances >= 0
        # Normalise the softmax after the weighted sum, where there are fewer values to scale.
        self.affinities = _clipped_exp(self.queries @ self.windows.mT)
        self.affinities *= np.exp(position_bias)[self.distances] * causal_mask
        self.scale = 1 / np.einsum("wqk->wq", self.affinities).reshape(-1, 1)
        self.context = (self.affinities @ self.windows).reshape(-1, width)
        self.context *= self.scale
        self.output = self.context @ self.value_map
        self.output += self.own

    def backward(
        self, grad_output: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return gradients with respect to the input embeddings, both projections and the relative position bias."""
        grad_sum = (grad_output @ self.value_map.T * self.scale).reshape(
            self.queries.shape
        )
        grad_logits = grad_sum @ self.windows.mT
        grad_logits -= np.einsum(
            "wqf,wqf->wq", grad_sum, self.context.reshape(grad_sum.shape)
        )[:, :, None]
        grad_logits *= self.affinities
        grad_queries = (grad_logits @ self.windows).reshape(grad_output.shape)
        grad_windows = grad_logits.mT @ self.queries
        grad_windows += self.affinities.mT @ grad_sum

        grad_blocks = np.zeros(
            (len(grad_windows) + 1, *self.queries.shape[1:]), grad_windows.dtype
        )
        grad_blocks[:-1] = grad_windows[:, : self.stride]
        grad_blocks[1:] += grad_windows[:, self.stride :]
        grad_blocks[1:] += (grad_output + grad_queries @ self.query_key_map.T).reshape(
            self.queries.shape
        )
        grad_projections = np.stack(
            [self.own.T @ grad_queries, self.context.T @ grad_output]
        )
        grad_bias = np.bincount(
            np.maximum(self.distances, 0).ravel(), grad_logits.sum(axis=0).ravel()
        )
        return (
            grad_blocks.reshape(-1, grad_output.shape[1]),
            grad_projections,
            grad_bias,
        )


class _HierarchicalSoftmax:
    """Computes each target class's probability as a product of logistic decisions, one per bit.

    Positions with the same target share a tree path, so they are grouped into tiles and each tile is multiplied
    by its path's weight matrix.
    """

    def __init__(self, hidden: np.ndarray, targets: np.ndarray, nodes: np.ndarray):
        order = np.argsort(targets, kind="stable")
        offsets = np.searchsorted(
            targets, np.arange(len(nodes) + 1, dtype=targets.dtype), sorter=order
        )
        order = order[offsets[0] :]
        counts = np.diff(offsets)
        tile_counts = -(-counts // _TILE_SIZE)
        # An extra trailing tile gives padding positions a slot with zero gradient.
        tile_counts[-1] += 1
        self.tile_offsets = lengths_to_offsets(tile_counts)
        slots = concat_ranges(self.tile_offsets[:-1] * _TILE_SIZE, counts)
        self.slot_of = np.full(len(targets), _PADDING)
        slot_to_pos = np.full(tile_counts.sum() * _TILE_SIZE, _PADDING)
        self.slot_of[order], slot_to_pos[slots] = slots, order
        self.is_filled = slot_to_pos.reshape(-1, 1, _TILE_SIZE) != _PADDING
        self.tiled = hidden.take(slot_to_pos.reshape(-1, _TILE_SIZE), axis=0)

        # The tree uses a binary heap layout, so a leaf's ancestors are the bit prefixes of its index.
        children = (np.arange(len(tile_counts)) + len(nodes))[:, None] >> np.arange(
            len(nodes).bit_length() - 1
        )
        self.paths = children >> 1
        self.signs = (1 - 2 * (children & 1)).astype(hidden.dtype)[:, :, None]
        self.astray = (nodes.take(self.paths, axis=0) * self.signs).repeat(
            tile_counts, axis=0
        )
        logits = self.astray[:, :, :-1] @ self.tiled.mT
        logits += self.astray[:, :, -1:]
        self.inverse_chances = _clipped_exp(logits)
        self.inverse_chances += 1

    def log_probabilities(self) -> np.ndarray:
        with np.errstate(over="ignore"):
            inverse_probs = self.inverse_chances.prod(axis=1)
        if np.isinf(inverse_probs).any():
            inverse_probs = self.inverse_chances.prod(axis=1, dtype=np.float64)
        return -np.log(inverse_probs.take(self.slot_of))

    def backward(self) -> tuple[np.ndarray, Gradient]:
        """Return gradients with respect to the hidden states and the tree nodes."""
        grad_logits = np.divide(1, self.inverse_chances, out=self.inverse_chances)
        grad_logits -= 1
        grad_logits *= self.is_filled.astype(grad_logits.dtype)
        grad_slots = (grad_logits.mT @ self.astray[:, :, :-1]).reshape(
            -1, self.tiled.shape[2]
        )
        grad_per_tile = grad_logits @ self.tiled, np.einsum("tlp->tl", grad_logits)
        grad_per_class = (
            np.dstack([_sum_runs(grad, self.tile_offsets) for grad in grad_per_tile])
            * self.signs
        )
        return grad_slots.take(self.slot_of, axis=0), _sum_by_row(
            self.paths, grad_per_class
        )


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis by pairwise reduction. Modifies ``values`` in place."""
    lengths = np.diff(offsets)
    positions, stride = concat_ranges(0, lengths), 1
    lowest_bits = positions & -positions
    while len(rows := np.flatnonzero(lowest_bits == stride)):
        values[rows - stride] += values[rows]
        stride *= 2
    sums = values.take(offsets[:-1], axis=0)
    sums[lengths == 0] = 0
    return sums


def _sum_by_row(rows: np.ndarray, vectors: np.ndarray) -> Gradient:
    index_map = np.bincount(rows.ravel())
    unique_rows = np.flatnonzero(index_map)
    index_map[unique_rows] = np.arange(len(unique_rows))
    inverse_indices = index_map.take(rows.ravel())
    sums = np.zeros((vectors.shape[-1], len(unique_rows)), vectors.dtype)
    for total, feature in zip(sums, vectors.reshape(rows.size, -1).T):
        np.add.at(total, inverse_indices, feature)
    return unique_rows, sums.T.copy()
