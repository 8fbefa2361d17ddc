"""Hashes of word shingles for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Text bytes that are hashed together; bounds the memory of a call.
BATCH_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[str, np.ndarray] = {}


def _powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_POWERS.get(name, ())) < n:
        steps = np.full(max(n, BATCH_BYTES + (BATCH_BYTES >> 2)), base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[name] = np.cumprod(steps)
    return _POWERS[name][:n]


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``hash_between`` gets the hash of any stretch of ``codes``."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers("step", _STEP, len(codes)), out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``starts`` to ``ends``; equal content has equal hashes wherever it stands."""
    return mix((sums[ends] - sums[starts]) * _powers("back", _BACK, len(sums))[starts])


def _batch(raw: list[bytes], size: int) -> Iterator[np.ndarray]:
    joined = _LOWER[np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)]
    space = _SPACE[joined]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    words = hash_between(running_hash(_BYTE_CODES[joined]), starts, ends)
    edges = np.cumsum([1] + [len(r) + 1 for r in raw])
    first = np.searchsorted(starts, edges)
    shingles = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        shingles = mix(shingles + words[k : k + len(shingles)])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(shingles[a : b - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.asarray([whole + w]))[0]
            yield np.asarray([whole])
        else:
            yield np.zeros(0, dtype=np.uint64)


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    Words stand between white space; A-Z counts as lower case. A text of fewer
    words has its whole sequence as one; NULL or a text without words has none.
    """
    raw: list[bytes] = []
    held = 0
    with np.errstate(over="ignore"):
        for text in texts:
            raw.append((text or "").encode("utf-8", "surrogatepass"))
            held += len(raw[-1])
            if held >= BATCH_BYTES:
                yield from _batch(raw, size)
                raw, held = [], 0
        if raw:
            yield from _batch(raw, size)
