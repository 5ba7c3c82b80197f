"""Text columns as byte arrays: spans and their hashes for a whole batch at once.

Python code that walks over words one by one costs microseconds for each.  These helpers look at
the bytes of a whole Arrow column, so that finding and hashing every word of a batch takes a few
vector operations.  White space is the ASCII kind (space, tab to carriage return) throughout;
these bytes never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Word separators as a regular expression for Spark's own functions.
SPACE = r"[\x20\x09-\x0D]"
#: Bytes of text that Python code takes at a time; a longer text is taken alone.
SLICE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Texts(NamedTuple):
    """The bytes of all texts of a batch, and where each text begins (one entry more than rows)."""

    data: np.ndarray
    starts: np.ndarray


class Spans(NamedTuple):
    """Stretches of bytes, each within one row's text, in order."""

    first: np.ndarray
    end: np.ndarray
    row: np.ndarray


def byte_slices(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of ``column``, whole rows only."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        if not len(sizes):
            continue
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def texts_of(column: pa.Array, lower: bool = False) -> Texts:
    """The bytes behind a string column; a null counts as an empty text."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    held = held[starts[0]:starts[-1]]
    return Texts(_LOWER[held] if lower else held, starts - starts[0])


def words_of(texts: Texts) -> Spans:
    """Every maximal run of bytes that are not white space."""
    data, starts = texts
    space = _IS_SPACE[data]
    after_space, before_space = np.ones(len(data), bool), np.ones(len(data), bool)
    after_space[1:] = space[:-1]
    before_space[:-1] = space[1:]
    filled = starts[:-1] < starts[1:]
    after_space[starts[:-1][filled]] = True
    before_space[starts[1:][filled] - 1] = True
    first = np.flatnonzero(~space & after_space)
    return Spans(first, np.flatnonzero(~space & before_space) + 1, rows_at(texts, first))


def rows_at(texts: Texts, position: np.ndarray) -> np.ndarray:
    """The row whose text holds each byte position."""
    return np.searchsorted(texts.starts, position, side="right") - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so that distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_known_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64.

    They are kept for the next batches, a few more than were needed: every worker holds its own.
    """
    if len(known := _known_powers.get(base, ())) < count:
        known = _powers(base, count + count // 8)
        if count <= 4 * SLICE_BYTES:
            _known_powers[base] = known
    return known[:count]


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, wherever the span stands."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return mixed((sums[end] - sums[first]) * powers(_BASE_INVERSE, len(data) + 1)[first]
                 + (end - first).astype(np.uint64))


def ranges(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers first, first + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - lengths), lengths)
