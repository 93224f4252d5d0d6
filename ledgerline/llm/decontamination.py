"""Detect overlap between training documents and a benchmark using winnowing.

In each window of words, the k-gram with the minimum hash is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, SIGMOD 2003). Identical windows select the same fingerprint, so joining both sides
on it finds every shared window. Each hit is then extended by comparing the actual words, so hash
collisions cannot cause false positives.

The benchmark can be arbitrarily large. Only a bounded-size bitmap of its fingerprints is broadcast,
which filters out nearly all training fingerprints before the shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    shiftright,
    struct,
    xxhash64,
)

from ledgerline.llm.hashing import (
    find_equal_runs,
    ngram_hashes,
    hash_items,
    find_true_runs,
    sliding_argmin,
)
from ledgerline.llm.rows import named, checkpoint_with_cleanup, text_bytes, with_lookup
from ledgerline.llm.tasks import apply_batched_udf, cache_per_worker
from ledgerline.operators.skew import join_lookup

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_BITS_PER_FINGERPRINT = 1024
_MAX_BITMAP_BITS = 1 << 27


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters: fingerprints of ``gram`` words detect every shared run of ``window`` words.

    A benchmark item shorter than ``window`` is treated as a single window and fingerprinted as a whole.
    """

    window: int = 13
    gram: int = 8

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError("a gram must have at least one word and fit into a window")

    def choices(
        self, words: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all k-gram hashes and the fingerprint position for each window of hashed words."""
        gram_size = self.gram if window_size == self.window else window_size
        hashes = ngram_hashes(words, gram_size)
        return hashes.view(np.int64), sliding_argmin(
            hashes, window_size - gram_size + 1
        )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _item_fingerprints(winnowing: Winnowing, text: bytes) -> list[tuple]:
    """Return each fingerprint with the passage its windows span, its offset in that passage and the window size."""
    words = _split_words(text)
    if not words:
        return []
    window_size = min(winnowing.window, len(words))
    hashes, positions = winnowing.choices(hash_items(words), window_size)
    return [
        (
            hashes[positions[start]],
            b" ".join(words[start : end - 1 + window_size]),
            positions[start] - start,
            window_size,
        )
        for start, end in zip(*find_equal_runs(positions))
    ]


@dataclass(frozen=True)
class _FingerprintFilter:
    """Fingerprints training text at each benchmark window size and keeps possible matches using the bitmap."""

    winnowing: Winnowing
    windows: list[int]
    bitmap: np.ndarray

    def fingerprints(self, text: bytes) -> list[tuple[int, list[int]]]:
        word_hashes = hash_items(_split_words(text))
        positions_by_hash = {}
        for window_size in self.windows:
            hashes, positions = self.winnowing.choices(word_hashes, window_size)
            unique_positions = positions[find_equal_runs(positions)[0]]
            bit_indices = hashes[unique_positions] & (64 * len(self.bitmap) - 1)
            for position in unique_positions[
                (self.bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            ].tolist():
                positions_by_hash.setdefault(int(hashes[position]), []).append(position)
        return list(positions_by_hash.items())


def _build_fingerprint_filter(
    fingerprints_df: DataFrame, winnowing: Winnowing
) -> _FingerprintFilter:
    num_fingerprints, window_sizes = fingerprints_df.agg(
        count("*"), collect_set("window")
    ).first()
    num_bits = min(
        1 << (_BITS_PER_FINGERPRINT * (num_fingerprints + 1)).bit_length(),
        _MAX_BITMAP_BITS,
    )
    bit_indices_df = fingerprints_df.select(
        col("fingerprint").bitwiseAND(num_bits - 1).alias("bit")
    )
    packed_bits = bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    sparse_bitmap = (
        bit_indices_df.groupBy(shiftright("bit", 6).alias("index"))
        .agg(packed_bits)
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[sparse_bitmap["index"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return _FingerprintFilter(winnowing, window_sizes, bitmap)


def _common_prefix_length(left: Iterable[bytes], right: Iterable[bytes]) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))


def _extend_hits(least_percent: int, text: bytes, hits: list[dict] | None) -> tuple:
    """Extend each hit in both directions along its passage, keeping matches at least one window long."""
    words, item_ids = _split_words(text), set()
    if not hits:
        return len(words), 0, [], [], False
    hit_mask = np.zeros(len(words), bool)
    for hit in hits:
        passage = hit["passage"].split()
        offset = hit["offset"]
        reversed_prefix = passage[:offset][::-1]
        suffix = passage[offset:]
        has_match = False
        for position in hit["places"]:
            start = position - _common_prefix_length(
                words[max(position - offset, 0) : position][::-1], reversed_prefix
            )
            end = position + _common_prefix_length(
                words[position : position + len(suffix)], suffix
            )
            if end - start >= hit["window"]:
                hit_mask[start:end] = has_match = True
        if has_match:
            item_ids.update(hit["items"])
    num_hit_words = int(hit_mask.sum())
    is_contaminated = num_hit_words > 0 and 100 * num_hit_words >= least_percent * len(
        words
    )
    return (
        len(words),
        num_hit_words,
        find_true_runs(hit_mask),
        sorted(item_ids),
        is_contaminated,
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    winnowing: Winnowing = Winnowing(),
    least_percent: int = 5,
    id_col: str = "doc_id",
    text: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Flag benchmark overlap, adding ``n_words``, ``n_hit``, ``hit_spans``, ``hit_items`` and ``contaminated``.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A word is a hit
    if it is part of a sequence matching a benchmark window. ``hit_spans`` holds the half-open ranges of
    these words, and ``hit_items`` the distinct ids of the matching items, as sorted strings. A document
    is contaminated if it has hits and they make up at least ``least_percent`` percent of its words.

    Null and empty texts have no words in either input. Items with a null id produce hits but are not
    listed. Duplicate items count once, and duplicate documents each get the same result.
    """
    entries_schema = (
        "array<struct<fingerprint: long, passage: binary, offset: long, window: int>>"
    )
    entries = apply_batched_udf(
        partial(_item_fingerprints, winnowing),
        entries_schema,
        text_bytes(item_text_col),
    )
    benchmark_fingerprints_df = checkpoint_with_cleanup(
        benchmark_df.select(
            named(item_id_col).cast("string").alias("item"), inline(entries)
        )
        .groupBy("fingerprint", "passage", "offset", "window")
        .agg(collect_set("item").alias("items"))
    )

    fingerprint_filter = _build_fingerprint_filter(benchmark_fingerprints_df, winnowing)
    get_filter = cache_per_worker(documents_df.sparkSession, lambda: fingerprint_filter)
    doc_key = struct(
        named(id_col).alias("id"), xxhash64(text_bytes(text)).alias("content")
    )
    candidates_schema = "array<struct<fingerprint: long, places: array<int>>>"
    candidates = apply_batched_udf(
        lambda data: get_filter().fingerprints(data),
        candidates_schema,
        text_bytes(text),
    )
    doc_fingerprints_df = checkpoint_with_cleanup(
        documents_df.select(doc_key.alias("key"), inline(candidates))
    )

    hit = struct("places", "passage", "offset", "window", "items")
    hits_df = (
        join_lookup(
            doc_fingerprints_df, benchmark_fingerprints_df, ["fingerprint"], "inner"
        )
        .select("key", hit.alias("hit"))
        .distinct()
    )

    def score_contamination(doc_hits: Column) -> Column:
        result_schema = (
            "n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, "
            "hit_items array<string>, contaminated boolean"
        )
        return apply_batched_udf(
            partial(_extend_hits, least_percent),
            result_schema,
            text_bytes(text),
            doc_hits,
        )

    return with_lookup(
        documents_df,
        doc_key,
        hits_df.groupBy("key").agg(collect_list("hit")),
        score_contamination,
    )
