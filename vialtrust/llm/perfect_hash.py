"""Minimal perfect hashes: n words take the slots 0 to n - 1, found without a search.

A word's bucket holds a number, and word and number together give the slot. The word that
takes a slot is stored there, so words outside the set are told apart with certainty.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

from vialtrust.llm.words import mix

#: Bytes of a stored word. Longer ones are stored as a marked digest, so size is bounded.
KEY_BYTES = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def stored_keys(words: list[bytes]) -> np.ndarray:
    """Words as fixed-width keys. They must not hold the bytes 0 and 1."""
    short = [w if len(w) < KEY_BYTES else b"\1" + blake2b(w, digest_size=15).hexdigest().encode() for w in words]
    return np.array(short, f"S{KEY_BYTES}")


def key_hashes(keys: np.ndarray) -> np.ndarray:
    lanes = keys.view(np.uint64).reshape(len(keys), KEY_BYTES // 8)
    total = np.zeros(len(keys), np.uint64)
    for k in range(lanes.shape[1]):
        total = mix((total ^ lanes[:, k]) * _ODD + np.uint64(k + 1))
    return total


def _places(hashes: np.ndarray, jumps: np.ndarray, size: int) -> np.ndarray:
    return (mix(hashes + jumps.astype(np.uint64) * _ODD) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """`jumps` holds the number of each bucket, or -1 - slot where a bucket has one word."""

    jumps: np.ndarray
    keys: np.ndarray

    def find(self, keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys outside the set."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        jumps = self.jumps[(hashes % np.uint64(len(self.keys))).astype(np.int64)]
        slots = np.where(jumps < 0, -1 - jumps, _places(hashes, np.maximum(jumps, 0), len(self.keys)))
        return np.where(self.keys[slots] == keys, slots, -1)


def build(keys: np.ndarray) -> PerfectHash:
    """A perfect hash of distinct keys. Full buckets are placed first, each with the first
    number that sends its words to free slots; words that are alone take what is left."""
    size = len(keys)
    hashes = key_hashes(keys)
    jumps, owner = np.zeros(size, np.int32), np.full(size, -1)
    order = np.argsort(hashes % np.uint64(max(size, 1)), kind="stable")
    buckets, starts, lengths = np.unique((hashes % np.uint64(max(size, 1)))[order], return_index=True, return_counts=True)
    for k in np.argsort(-lengths, kind="stable"):
        if lengths[k] == 1:
            break
        members = order[starts[k] : starts[k] + lengths[k]]
        if len(np.unique(hashes[members])) < len(members):
            raise ValueError("two keys have the same 64-bit hash")
        jump = 0
        while True:
            slots = _places(hashes[members], np.full(len(members), jump), size)
            if len(set(slots.tolist())) == len(members) and (owner[slots] < 0).all():
                break
            jump += 1
        owner[slots], jumps[int(buckets[k])] = members, jump
    alone, free = lengths == 1, np.flatnonzero(owner < 0)
    owner[free] = order[starts[alone]]
    jumps[buckets[alone].astype(np.int64)] = -1 - free
    return PerfectHash(jumps, keys[owner])
