"""A cuckoo filter over 64-bit codes: membership with rare false positives, and deletion."""

from __future__ import annotations

import numpy as np

from starsales.llm.text_arrays import mixed

SLOTS = 4
#: Slots for each code to hold; at this load, moving fingerprints about always finds them room soon.
SPARE = 1.4
#: Passes over the codes still without a slot before a larger table is taken.
PASSES = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; each code may stand in either of two buckets.

    Equal fingerprints are kept once per code added, so deleting a code that was added never hides
    another one.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, codes: np.ndarray) -> "CuckooFilter":
        """A filter that holds the given codes."""
        buckets = 1 << int(np.ceil(np.log2(max(1.0, SPARE * len(codes) / SLOTS))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made._place(codes):
                return made
            buckets *= 2

    @classmethod
    def loaded(cls, stored: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(stored, np.uint16).reshape(-1, SLOTS).copy())

    def stored(self) -> bytes:
        return self.table.tobytes()

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(print_.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _home(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mixed(codes)
        return ((spread & np.uint64(len(self.table) - 1)).astype(np.int64),
                ((spread >> np.uint64(40)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16))

    def _place(self, codes: np.ndarray) -> bool:
        """Put every code's fingerprint into a free slot, pushing others to their second bucket."""
        bucket, print_ = self._home(codes)
        for turn in range(PASSES):
            if not len(bucket):
                return True
            order = np.argsort(bucket, kind="stable")
            bucket, print_ = bucket[order], print_[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.table[bucket] == 0
            fits = rank < free.sum(1)
            slot = np.argsort(~free[fits], axis=1, kind="stable")[np.arange(fits.sum()), rank[fits]]
            self.table[bucket[fits], slot] = print_[fits]
            bucket, print_, rank = bucket[~fits], print_[~fits], rank[~fits]
            if turn:  # one of each full bucket takes the slot of an earlier fingerprint
                pushes = np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)]
                at, slot = bucket[pushes], (turn + bucket[pushes]) % SLOTS
                out = self.table[at, slot]
                self.table[at, slot] = print_[pushes]
                print_[pushes] = out
            bucket = self._other(bucket, print_)
        return False

    def holds(self, codes: np.ndarray) -> np.ndarray:
        """Whether each code may have been added; false only for codes that were not."""
        bucket, print_ = self._home(codes)
        near = self.table[bucket] == print_[:, None]
        return near.any(1) | (self.table[self._other(bucket, print_)] == print_[:, None]).any(1)

    def remove(self, codes: np.ndarray) -> None:
        """Take out codes that were added, one fingerprint for each."""
        bucket, print_ = self._home(codes)
        for _ in range(2):  # first where the codes belong, then what is left in the other buckets
            order = np.lexsort((print_, bucket))
            bucket, print_ = bucket[order], print_[order]
            place = bucket << 16 | print_
            rank = np.arange(len(place)) - np.searchsorted(place, place)
            held = self.table[bucket] == print_[:, None]
            found = rank < held.sum(1)
            slot = np.argsort(~held[found], axis=1, kind="stable")[np.arange(found.sum()), rank[found]]
            self.table[bucket[found], slot] = 0
            bucket, print_ = self._other(bucket[~found], print_[~found]), print_[~found]
