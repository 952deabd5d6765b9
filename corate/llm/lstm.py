"""A NumPy bidirectional LSTM that scores every item in a sequence.

Sequences are packed rather than padded. They are sorted by descending length, so each time step
processes a shrinking prefix of the batch. Both directions are stacked in a single array.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from corate.llm.arrays import lengths_to_offsets, row_indices, positions_in_rows
from corate.llm.training import sigmoid


class _ForwardCache(NamedTuple):
    """Input indices, gate activations, cell states and outputs by direction and packed position."""

    steps: list[tuple[int, int]]
    items: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    outputs: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """LSTM weights by direction. Gates are concatenated as input, forget, output, candidate."""

    reading: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    head: np.ndarray

    @classmethod
    def random(cls, n_features: int, n_hidden: int, seed: int) -> BiLstm:
        rng = np.random.default_rng(seed)
        shapes = [
            (n_features, 4 * n_hidden),
            (n_hidden, 4 * n_hidden),
            (1, 4 * n_hidden),
            (n_hidden, 1),
        ]
        return cls(
            *(rng.normal(0, 0.1, (2, *shape)).astype(np.float32) for shape in shapes)
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.reading, self.recurrent, self.bias, self.head]

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``features``, which concatenates sequences of ``lengths``."""
        return self._read_out(self._forward(features, lengths))

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss, ignoring items with a NaN label."""
        steps, indices, gates, cells, outputs = cache = self._forward(features, lengths)
        d_logits = np.nan_to_num(sigmoid(self._read_out(cache)) - labels)
        d_logits = d_logits[indices, None] / max(1, int(np.isfinite(labels).sum()))
        d_outputs = d_logits * self.head.mT
        d_cells = np.zeros_like(cells)
        d_gates = np.empty_like(gates)
        prev_outputs = np.zeros_like(outputs)
        for step, (start, end) in reversed(list(enumerate(steps))):
            curr = np.s_[:, start:end]
            prev = np.s_[:, steps[step - 1][0] : steps[step - 1][0] + end - start]
            input_gate, forget_gate, output_gate, candidate = np.split(
                gates[curr], 4, axis=2
            )
            tanh_cell = np.tanh(cells[curr])
            d_cell = d_cells[curr] + d_outputs[curr] * output_gate * (1 - tanh_cell**2)
            gate_grads = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * (cells[prev] if step else 0) * forget_gate * (1 - forget_gate),
                d_outputs[curr] * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_gates[curr] = np.concatenate(gate_grads, axis=2)
            if step:
                d_cells[prev] = d_cell * forget_gate
                d_outputs[prev] += d_gates[curr] @ self.recurrent.mT
                prev_outputs[curr] = outputs[prev]
        return [
            features[indices].mT @ d_gates,
            prev_outputs.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            outputs.mT @ d_logits,
        ]

    def _forward(self, features: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        seq_ids = row_indices(lengths)
        positions = positions_in_rows(lengths)
        forward_idx = np.lexsort((seq_ids, -lengths[seq_ids], positions))
        indices = np.stack(
            [
                forward_idx,
                forward_idx + (lengths[seq_ids] - 1 - 2 * positions)[forward_idx],
            ]
        )
        steps = list(pairwise(lengths_to_offsets(np.bincount(positions)).tolist()))

        n = self.recurrent.shape[1]
        gates = features[indices] @ self.reading + self.bias
        cells, outputs = np.empty((2, 2, len(features), n), gates.dtype)
        cell = output = np.zeros((2, len(lengths), n), gates.dtype)
        for start, end in steps:
            step_gates = gates[:, start:end]
            step_gates += output[:, : end - start] @ self.recurrent
            sigmoid_gates = step_gates[..., : 3 * n]
            candidate = step_gates[..., 3 * n :]
            sigmoid_gates[:], candidate[:] = sigmoid(sigmoid_gates), np.tanh(candidate)
            cell = (
                sigmoid_gates[..., :n] * candidate
                + sigmoid_gates[..., n : 2 * n] * cell[:, : end - start]
            )
            output = sigmoid_gates[..., 2 * n :] * np.tanh(cell)
            cells[:, start:end], outputs[:, start:end] = cell, output
        return _ForwardCache(steps, indices, gates, cells, outputs)

    def _read_out(self, cache: _ForwardCache) -> np.ndarray:
        direction_logits = (cache.outputs @ self.head).ravel()
        return np.bincount(cache.items.ravel(), direction_logits).astype(
            direction_logits.dtype
        )
