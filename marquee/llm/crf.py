"""A linear-chain conditional random field with two labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    """Weights of each feature for both labels, and of each pair of neighbouring labels."""

    names: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def decode(self, sequence: list[list[str]]) -> list[int]:
        """The most likely labels of a sequence, by Viterbi; the lower label wins ties."""
        if not sequence:
            return []
        scores = np.array([self.weights[[self.names[f] for f in features if f in self.names]].sum(axis=0) for features in sequence])
        best, back = scores[0], []
        for score in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        labels = [int(best.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train_chain(sequences: list[list[list[str]]], labels: list[list[int]], *, steps: int = 200, rate: float = 0.1,
                penalty: float = 1e-3) -> ChainModel:
    """Maximise the likelihood of the labels with Adam; all sequences advance together, position by position."""
    names = {f: i for i, f in enumerate(sorted({f for s in sequences for features in s for f in features}))}
    count, longest = len(sequences), max(map(len, sequences))
    rows = np.array([(i, t, names[f]) for i, s in enumerate(sequences) for t, features in enumerate(s) for f in features])
    present = np.zeros((count, longest), bool)
    wanted = np.zeros((count, longest, 2))
    for i, own in enumerate(labels):
        present[i, : len(own)] = True
        wanted[i, np.arange(len(own)), own] = 1
    table = np.zeros((count * longest, len(names)), np.float32)
    table[rows[:, 0] * longest + rows[:, 1], rows[:, 2]] = 1
    seen_moves = np.einsum("ita,itb->ab", wanted[:, :-1], wanted[:, 1:])

    value = np.zeros(2 * len(names) + 4)
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        weights, moves = value[:-4].reshape(-1, 2), value[-4:].reshape(2, 2)
        scores = (table @ weights.astype(np.float32)).reshape(count, longest, 2).astype(float)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(present[:, t, None], _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            onward = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(present[:, t + 1, None], onward, 0)
        total = _log_sum(ahead[:, -1], 1)
        single = np.exp(ahead + behind - total[:, None, None]) * present[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        expected = (pairs * present[:, 1:, None, None]).sum(axis=(0, 1))
        slope = np.concatenate(((table.T @ (wanted - single).reshape(-1, 2).astype(np.float32)).ravel(), (seen_moves - expected).ravel()))
        slope = slope / count - penalty * value
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        value = value + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ChainModel(names, value[:-4].reshape(-1, 2), value[-4:].reshape(2, 2))
