"""Suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, JACM 2006)."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbols are packed into one 63-bit sort key, and the alphabet can be as large as the input.
MAX_SYMBOLS = (1 << 21) - 2

_COMPARED_BYTES = 64


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of an array of positive integers, in lexicographic suffix order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    alphabet_size = int(padded.max()) + 1
    pairs = padded[:-1] * alphabet_size + padded[1:]

    # Sort the triples at the sample positions. The last triple in the 1 mod 3 class must include padding.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * alphabet_size + padded[sample + 2]
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)

    # Break ties between equal triples by recursively sorting the suffixes of the rank sequence.
    if triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    return _merge_suffixes(sample[sample < size], padded, pairs)


def _merge_suffixes(
    sample: np.ndarray, padded: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Merge the non-sample suffixes into the sorted sample.

    Advancing by one or two symbols puts both suffixes in the sample, so those symbols plus a rank order them.
    """
    size = len(padded) - 3
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] * size + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * size + rank[starts + 2]

    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(one_symbol_key(non_sample))]
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample))
        + np.searchsorted(two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample))
    )
    merged = np.full(size, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def find_repeated_windows(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Return a boolean mask per text marking the ``length``-byte windows that also occur elsewhere in ``texts``.

    Every text must be at least ``length`` bytes long. Suffixes with a common prefix are adjacent in the
    suffix array, so only consecutive suffixes need to be compared.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    if ends[-1] >= MAX_SYMBOLS:
        raise ValueError(f"at most {MAX_SYMBOLS} bytes can be sorted at once")
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    symbols = data.astype(np.int64) + 1
    # End each text with a unique sentinel so matches cannot span texts and the recursion stays shallow.
    symbols[ends] = 257 + np.arange(len(texts))

    starts = build_suffix_array(symbols)
    starts = starts[np.repeat(ends, sizes + 1)[starts] - starts >= length]
    left_starts = starts[:-1]
    right_starts = starts[1:]
    for offset in range(0, length, _COMPARED_BYTES):
        prefixes = sliding_window_view(
            data[offset:], min(_COMPARED_BYTES, length - offset)
        )
        is_match = (prefixes[left_starts] == prefixes[right_starts]).all(axis=1)
        left_starts = left_starts[is_match]
        right_starts = right_starts[is_match]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left_starts] = is_repeated[right_starts] = True
    return [
        is_repeated[end - size : end - length + 1]
        for end, size in zip(ends.tolist(), sizes.tolist())
    ]
