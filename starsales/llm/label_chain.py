"""A linear-chain conditional random field with two labels, over many sequences at once.

Only the ratio between the two labels matters, so every message is one number per token: how much
likelier the second label is.  That keeps the recursions short and free of underflow.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Scores beyond this change no marginal that a double can show.
LIMIT = 30.0


class Chains(NamedTuple):
    """Sequences of tokens laid one after the other, the longest first in ``begin``."""

    begin: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, row: np.ndarray) -> "Chains":
        """One sequence for each run of equal values."""
        begin = np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)])
        sizes = np.diff(np.append(begin, len(row)))
        order = np.argsort(-sizes, kind="stable")
        return cls(begin[order], sizes[order])

    def steps(self) -> list[np.ndarray]:
        """For each place in a sequence, the tokens that stand there."""
        if not len(self.sizes):
            return []
        longer = np.searchsorted(-self.sizes, -np.arange(self.sizes[0]), side="left")
        return [self.begin[:count] + place for place, count in enumerate(longer)]


def messages(scores: np.ndarray, moves: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward ratios of the second label for every token.

    ``scores`` says how much each token itself favours the second label, and ``moves[i, j]`` how much
    label ``j`` is favoured after label ``i``, all as logarithms.
    """
    own, move = np.exp(np.clip(scores, -LIMIT, LIMIT)), np.exp(moves)
    ahead, back = own.copy(), np.ones(len(own))
    for before, here in zip(steps, steps[1:]):
        last = ahead[before[:len(here)]]
        ahead[here] *= (move[0, 1] + last * move[1, 1]) / (move[0, 0] + last * move[1, 0])
    for here, after in zip(steps[-2::-1], steps[:0:-1]):
        coming = own[after] * back[after]
        back[here[:len(after)]] = (move[1, 0] + coming * move[1, 1]) / (move[0, 0] + coming * move[0, 1])
    return ahead, back


def marginals(scores: np.ndarray, moves: np.ndarray, chains: Chains) -> np.ndarray:
    """The probability of the second label for every token, given its whole sequence."""
    ahead, back = messages(scores, moves, chains.steps())
    return ahead * back / (1 + ahead * back)


def fit(features: np.ndarray, count: int, labels: np.ndarray, chains: Chains, passes: int = 100,
        penalty: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``count`` features and the moves between labels, by Newton steps on the likelihood.

    ``features`` holds a row of feature numbers for each token.  Each weight is moved on its own by
    its slope over its curvature, which counts a token's other features too, as these move with it.
    ``penalty`` pulls weights towards zero.
    """
    weights, moves = np.zeros(count), np.zeros((2, 2))
    steps, width = chains.steps(), features.shape[1]
    first = np.zeros(len(labels), bool)
    first[chains.begin] = True
    inner = np.flatnonzero(~first)
    pairs = np.bincount(2 * labels[inner - 1] + labels[inner], minlength=4).reshape(2, 2)
    total = lambda values: np.bincount(features.ravel(), np.repeat(values, width), count)
    for _ in range(passes):
        scores = weights[features].sum(1)
        ahead, back = messages(scores, moves, steps)
        likely = ahead * back / (1 + ahead * back)
        slope = total(likely - labels) + penalty * weights
        weights -= np.clip(slope / (width * total(likely * (1 - likely)) + penalty), -1, 1)
        own = np.exp(np.clip(scores[inner], -LIMIT, LIMIT)) * back[inner]
        joint = np.exp(moves)[:, :, None] * np.stack([np.stack([np.ones(len(inner)), own]),
                                                      np.stack([ahead[inner - 1], ahead[inner - 1] * own])])
        joint /= joint.sum((0, 1))
        slope = joint.sum(2) - pairs + penalty * moves
        moves -= np.clip(slope / (4 * (joint * (1 - joint)).sum(2) + penalty), -1, 1)
    return weights, moves
