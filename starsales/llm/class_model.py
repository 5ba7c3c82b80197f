"""A maximum-entropy model of the next word's class, with context features hashed into one table.

A class is told in two choices, its group of classes and then the class within the group, so that a
token needs the scores of a few options only, not of all classes.  An option's score is its base score
plus what each feature of the context has stored for it; the probabilities of a choice's options are the
softmax of these scores.  The table has a fixed number of rows, and features whose hashes meet share
one, so the model's size doesn't depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starsales.llm.text_arrays import mixed

#: Tokens that are scored, or learned from, at a time.
BATCH_TOKENS = 2048
#: Rows that follow each other in one running sum; all running sums of a batch move on together.
RUN = 64
#: Scores are kept within these bounds, so that their exponentials stay finite.
LIMIT = 80.0
#: How far a feature's scores for a choice move at their first use; later moves shrink with the root of the uses.
FIRST_STEP = 1.2
#: The context before a text's first token.
_START = np.uint64(0x5354415254)


class ClassModel(NamedTuple):
    """Base scores by choice and option; the same by feature row; how often each row's choice was learned from.

    Choice 0 is between the groups, and choice ``1 + g`` between the classes of group ``g``.
    """

    base: np.ndarray
    table: np.ndarray
    uses: np.ndarray

    @classmethod
    def new(cls, base: np.ndarray, rows: int) -> ClassModel:
        """A model that has learned nothing yet; ``base`` has the logarithm of each class's probability."""
        groups = int(len(base) ** 0.5)
        options = -(-len(base) // groups)
        scores = np.full((1 + groups, max(groups, options)), -1e9)
        scores[1:, :options].flat[:len(base)] = base
        scores[0, :groups] = np.logaddexp.reduce(scores[1:], axis=1)
        return cls(scores.astype(np.float32), np.zeros((rows, *scores.shape), np.float32), np.zeros((rows, len(scores)), np.int64))

    def packed(self) -> ClassModel:
        """The same in half the room, for sending it to tasks."""
        return self._replace(table=self.table.astype(np.float16))

    def copy(self) -> ClassModel:
        return ClassModel(self.base, self.table.astype(np.float32), self.uses.copy())


def context_rows(codes: np.ndarray, starts: np.ndarray, rows: int) -> np.ndarray:
    """The table rows of every token's three features: the word before it, the one before that, and both.

    ``codes`` has a code for each token of all texts, and ``starts`` the first token of each text.
    """
    last, skipped = np.roll(codes, 1), np.roll(codes, 2)
    last[starts] = skipped[starts] = _START
    second = starts + 1
    skipped[second[second < np.append(starts[1:], len(codes))]] = _START
    features = last, mixed(skipped + np.uint64(1)), mixed(last * np.uint64(3) + mixed(skipped))
    return np.stack([(mixed(f + np.uint64(2)) % np.uint64(rows)).astype(np.int32) for f in features], 1)


class Choices(NamedTuple):
    """Both choices of several tokens, all first ones before all second ones.

    ``at`` has a row for each feature: the places of the choices among those of all table rows.
    """

    kind: np.ndarray
    taken: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, model: ClassModel, features: np.ndarray, classes: np.ndarray) -> Choices:
        kinds, options = model.base.shape
        group, within = np.divmod(classes, options)
        kind = np.concatenate([np.zeros_like(group), 1 + group])
        return cls(kind, np.concatenate([group, within]), np.tile(features.T.astype(np.int64) * kinds, 2) + kind)


def _odds(model: ClassModel, choices: Choices) -> np.ndarray:
    """How likely every option of each choice is, not yet divided by the sum."""
    out, table = np.take(model.base, choices.kind, axis=0), model.table.reshape(-1, model.base.shape[1])
    for at in choices.at:
        out += np.take(table, at, axis=0)
    return np.exp(np.clip(out, -LIMIT, LIMIT, out=out), out=out)


def _batches(count: int) -> Iterator[slice]:
    return (slice(first, first + BATCH_TOKENS) for first in range(0, count, BATCH_TOKENS))


def class_scores(model: ClassModel, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The log10 probability of each token's own class."""
    out = np.zeros(len(classes))
    for part in _batches(len(classes)):
        choices = Choices.of(model, features[part], classes[part])
        odds = _odds(model, choices)
        likely = odds[np.arange(len(odds)), choices.taken] / np.einsum("ij->i", odds)
        out[part] = np.log10(likely).reshape(2, -1).sum(0)
    return out


class Places(NamedTuple):
    """Different places of a table, how often each is named, and the names' positions in that order."""

    named: np.ndarray
    size: np.ndarray
    first: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, at: np.ndarray) -> Places:
        # Place and position in one number: sorting these is several times faster than sorting positions by place.
        both = np.sort(at.astype(np.int64) << 32 | np.arange(len(at)))
        at, order = both >> 32, both & 0xFFFFFFFF
        first = np.flatnonzero(np.diff(at, prepend=-1))
        return cls(at[first], np.diff(first, append=len(at)), first, order)


def _sums(places: Places, rows: np.ndarray) -> np.ndarray:
    """The sum of each place's ``rows``, as the difference between two running sums over all of them."""
    order = np.append(places.order, np.zeros(-len(places.order) % RUN, np.int64)).reshape(-1, RUN).T
    runs = np.take(rows, order, axis=0).astype(np.float64)
    for before, here in zip(runs, runs[1:]):
        here += before
    runs[:, 1:] += runs[-1, :-1].cumsum(0)
    run, step = np.divmod(places.first + places.size - 1, RUN)
    return np.diff(np.take(runs.reshape(-1, rows.shape[1]), step * runs.shape[1] + run, axis=0), axis=0, prepend=0)


def add_rows(table: np.ndarray, places: Places, rows: np.ndarray, factors: np.ndarray) -> None:
    """Add to each named place of a table the sum of its ``rows`` times the place's factor."""
    change = (_sums(places, rows) * factors[:, None]).astype(table.dtype)
    change += np.take(table, places.named, axis=0)
    # Whole rows as single values, which numpy writes faster than rows of numbers.
    row = np.dtype((np.void, change.itemsize * change.shape[1]))
    np.put(table.view(row), places.named, change.view(row))


def learn_from(model: ClassModel, features: np.ndarray, classes: np.ndarray) -> None:
    """Move the model's table along the likelihood's slope, one batch of tokens after the other."""
    table, uses = model.table.reshape(-1, model.base.shape[1]), model.uses.reshape(-1)
    for part in _batches(len(classes)):
        choices = Choices.of(model, features[part], classes[part])
        slope = _odds(model, choices)
        slope /= -np.einsum("ij->i", slope)[:, None]
        slope[np.arange(len(slope)), choices.taken] += 1
        places = Places.of(choices.at.ravel())
        uses[places.named] += places.size
        steps = FIRST_STEP / np.sqrt(uses[places.named] * places.size * len(choices.at))
        add_rows(table, places._replace(order=places.order % len(slope)), slope, steps)
