"""64-bit word and n-gram hashing, and sliding-window minima over the hashes."""

from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


def hash_items(items: Collection[bytes] | Collection[str]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each item."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_B)
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram of ``symbols`` in ``O(log n)`` passes."""
    if len(symbols) < n:
        return np.empty(0, np.uint64)
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, current_size = symbols, 1
    for bit in bin(n)[3:]:
        hashes = (
            hashes[:-current_size] * np.uint64(pow(_BASE, current_size, 1 << 64))
            + hashes[current_size:]
        )
        current_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + symbols[current_size:]
            current_size += 1
    return mix64(hashes)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window.

    Only the high 32 bits are compared and ties go to the leftmost, so identical windows select the same offset.
    """
    if len(hashes) < window_size:
        return np.empty(0, np.int64)
    minima = (hashes & _HIGH_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & ~_HIGH_32_MASK).view(np.int64)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the maximal runs of true values as half-open ranges."""
    starts, ends = find_equal_runs(mask)
    is_true_run = mask[starts]
    return list(zip(starts[is_true_run].tolist(), ends[is_true_run].tolist()))
