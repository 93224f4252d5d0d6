"""One-permutation MinHash signatures of word shingles, and exact Jaccard comparison of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ledgerline.llm.hashing import find_equal_runs, ngram_hashes, hash_items, mix64

# Number of 64-bit words in a shingle set's parity bitmap.
PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Each text is represented as a set of ``shingle_words``-word shingles, after lowercasing A-Z and splitting
    on ASCII whitespace. A shorter text forms a single shingle. Two texts match if their Jaccard similarity
    is at least ``least_percent`` percent. Texts with similarity ``s`` share no bucket with a probability
    of about ``(1 - s ** band_rows) ** bands``: by default 5e-6 at 0.8, and 1e-13 at 0.9.
    """

    shingle_words: int = 5
    least_percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.least_percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, and the threshold a percentage above 0"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the text's set of word shingles."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[i:] for i in range(min(self.shingle_words, len(words))))),
            )
        )

    def links(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold. Both texts must contain words."""
        left_shingles = self.shingles(left)
        right_shingles = self.shingles(right)
        overlap = len(left_shingles & right_shingles)
        return 100 * overlap >= self.least_percent * (
            len(left_shingles) + len(right_shingles) - overlap
        )

    def hashed(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's shingle hashes and a parity bitmap in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        hashes = hash_items(self.shingles(text)).view(np.int64)
        flip_counts = np.bincount(
            hashes % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
        )
        return hashes, np.packbits(flip_counts % 2).view(np.int64)


class MinHasher:
    """One-permutation hashing with optimal densification (Shrivastava, ICML 2017).

    Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum. An
    empty bin probes the others in its own random order and copies the value of the first non-empty one.
    """

    def __init__(self, similarity: SimilaritySettings):
        self._similarity = similarity
        self._bins = similarity.bands * similarity.band_rows

    @cached_property
    def _attempts(self) -> np.ndarray:
        """Densification probe table: ``[source, target]`` holds ``probe_rank * bins + source``."""
        sort_keys = mix64(np.arange(1, self._bins**2 + 1, dtype=np.uint64)).reshape(
            self._bins, self._bins
        )
        np.fill_diagonal(sort_keys, 0)
        probe_ranks = sort_keys.argsort(axis=0).argsort(axis=0)
        return (probe_ranks * self._bins + np.arange(self._bins)[:, None]).astype(
            np.int32
        )

    @cached_property
    def _salts(self) -> np.ndarray:
        return mix64(np.arange(1, self._bins + 1, dtype=np.uint64))

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return one MinHash value per bin. ``hashes`` must be non-empty and sorted in ascending order."""
        bins = (((hashes >> 32) * np.uint64(self._bins)) >> 32).view(np.int64)
        bin_starts, _ = find_equal_runs(bins)
        min_hashes = np.zeros(self._bins, np.uint64)
        min_hashes[bins[bin_starts]] = hashes[bin_starts]
        return min_hashes[self._attempts[bins[bin_starts]].min(axis=0) % self._bins]

    def buckets(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the distinct shingle count and one LSH bucket per band. A text without words has no buckets."""
        word_hashes = hash_items(text.lower().split())
        if not len(word_hashes):
            return 0, np.empty(0, np.int64)
        hashes = np.sort(
            ngram_hashes(
                word_hashes, min(self._similarity.shingle_words, len(word_hashes))
            )
        )
        bands = mix64(self.signature(hashes) ^ self._salts).reshape(
            self._similarity.bands, -1
        )
        return len(find_equal_runs(hashes)[0]), bands.sum(axis=1).view(np.int64)
