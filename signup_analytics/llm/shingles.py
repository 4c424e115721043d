"""Word shingles as sorted arrays of 64-bit hashes, and MinHash values over them.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return in the UTF-8 text; A-Z count as a-z. All words of a text are hashed at
once on its bytes. Two different shingles share a hash with a probability of about one in
10^19.
"""

from __future__ import annotations

import numpy as np

_draw = np.random.default_rng(2024)
# A random number per byte value, the same for a letter in either case.
_VALUES = _draw.integers(0, 1 << 64, 256, dtype=np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_SOLID = np.ones(256, dtype=bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Bytes hashed at a time, which bounds the memory that a very long text takes.
_SLICE = 1 << 22


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that similar inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _slices(data: np.ndarray):
    """``data`` in parts that end where a word ends."""
    while len(data) > _SLICE:
        gaps = np.flatnonzero(~_SOLID[data[:_SLICE]])
        cut = int(gaps[-1]) if len(gaps) else _SLICE + int(np.argmin(np.append(_SOLID[data[_SLICE:]], False)))
        yield data[:cut]
        data = data[max(cut, 1) :]
    yield data


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of ``text``; none for a null text."""
    whole = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    hashes = []
    for data in _slices(whole):
        solid = _SOLID[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        starts = np.flatnonzero(begins[solid])
        if not len(starts):
            continue
        letters = data[solid]
        lengths = np.diff(np.append(starts, len(letters)))
        places = np.arange(len(letters)) - np.repeat(starts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
        hashes.append(mixed(np.add.reduceat(_VALUES[letters] * powers[places], starts)))
    return np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words of ``text``.

    A text of fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        out = mixed(out * _STEP + hashes[i : i + count])
    return np.unique(out)


def permutations(size: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``size`` permutations of the 32-bit numbers."""
    draw = np.random.default_rng(seed)
    multipliers = draw.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return multipliers, draw.integers(0, 1 << 32, size, dtype=np.uint32)


def minima(shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray, block: int = 2048) -> np.ndarray:
    """The least value of each permutation over a non-empty set of shingles."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(multipliers), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(high), block):
        part = high[start : start + block]
        np.minimum(least, (multipliers[:, None] * part[None, :] + offsets[:, None]).min(axis=1), out=least)
    return least
