"""Count tokens in text while avoiding most tokenizer calls.

A text's token count is the sum over its pre-tokens, resolved through a two-tier lookup. The first tier is a
fixed-size broadcast table of encoded lengths for frequent pre-tokens. The second is a bounded per-worker
cache that calls the tokenizer on a miss. Counting is entirely map-side; pre-tokens are never shuffled.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerline.llm.hashing import hash_items
from ledgerline.llm.pretokens import BOUNDARY_PATTERN, BoundedCache, pre_tokens
from ledgerline.llm.rows import text_bytes, with_struct_fields
from ledgerline.llm.sentence_pieces import PieceEncoder
from ledgerline.llm.tasks import apply_batched_udf, slice_batches, cache_per_worker

_SAMPLE_TASKS = 8
_MAX_COUNTED_PRE_TOKENS = 500_000
_LENGTH_MASK = np.uint64(0xFF)

# Tokenizer steps known never to cross a pre-token boundary. Each entry lists only the settings that must match.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
)
_LOCAL_STEPS = (
    {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class Encoder(Protocol):
    """A tokenizer that encodes a text by concatenating the token IDs of its pre-tokens."""

    def pre_tokens(self, text: str) -> Iterable[list[str]]: ...

    def ids(self, pre_token: str) -> list[int]: ...


class JsonEncoder:
    """Encoder backed by the ``tokenizers`` package. Texts are not pre-split if any step is unrecognized."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _can_cut(json.loads(self._tokenizer.to_str()))

    def pre_tokens(self, text: str) -> Iterable[list[str]]:
        return pre_tokens(text) if self._can_cut else [[text]]

    def ids(self, pre_token: str) -> list[int]:
        return self._tokenizer.encode(pre_token, add_special_tokens=False).ids


def _can_cut(config: dict) -> bool:
    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(settings.items() <= step.items() for settings in known_steps)

    def is_split_safe(token: dict) -> bool:
        return not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or BOUNDARY_PATTERN.search(token["content"])
        )

    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers") or step.get("pretokenizers") or ():
            yield from _flatten_steps(child)
    elif step:
        yield step


class LengthTable:
    """Hash table with 8-byte slots, each holding a pre-token's hash with its encoded length as the low byte.

    The low bits determine the slot index, so a lookup still compares all 64 bits. On a slot collision,
    the first pre-token is kept.
    """

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, bits: int):
        if bits < 8:
            raise ValueError("the table needs at least 8 bits")
        in_range = (lengths > 0) & (lengths <= _LENGTH_MASK)
        hashes = hashes[in_range]
        lengths = lengths[in_range].astype(np.uint64)
        self._slots = np.zeros(1 << bits, np.uint64)
        slots, first_indices = np.unique(self._slot_of(hashes), return_index=True)
        self._slots[slots] = (hashes[first_indices] & ~_LENGTH_MASK) | lengths[
            first_indices
        ]

    def lengths(self, hashes: np.ndarray) -> np.ndarray:
        """Return the stored length for each hash, or 0 on a miss."""
        entries = self._slots[self._slot_of(hashes)]
        return (entries & _LENGTH_MASK) * ((entries ^ hashes) <= _LENGTH_MASK)

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._slots) - 1)


class _TwoTierTokenCounter:
    def __init__(self, load_encoder: Callable[[], Encoder], table: LengthTable):
        self._encoder, self._table = load_encoder(), table
        self._cache = BoundedCache(partial(_encoded_length, self._encoder))

    def count(self, text: bytes) -> int:
        total = 0
        for chunk in self._encoder.pre_tokens(text.decode(errors="replace")):
            lengths = self._table.lengths(hash_items(chunk))
            misses = map(chunk.__getitem__, np.flatnonzero(lengths == 0).tolist())
            total += int(lengths.sum()) + sum(map(self._cache.__getitem__, misses))
        return total


def _encoded_length(encoder: Encoder, pre_token: str) -> int:
    return len(encoder.ids(pre_token))


def _build_length_table(
    texts: DataFrame, load_encoder: Callable[[], Encoder], sample_rows: int, bits: int
) -> LengthTable:
    """Build the table from pre-tokens that repeat within a sample partition, using a fixed number of tasks."""
    get_encoder = cache_per_worker(texts.sparkSession, load_encoder)

    def count_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, counts = get_encoder(), Counter()
        for text in (
            text
            for batch in slice_batches(batches)
            for text in batch.column(0).to_pylist()
        ):
            for chunk in encoder.pre_tokens(text.decode(errors="replace")):
                counts.update(chunk)
                if len(counts) > _MAX_COUNTED_PRE_TOKENS:
                    counts = Counter(
                        dict(counts.most_common(_MAX_COUNTED_PRE_TOKENS // 2))
                    )
        frequent = {
            pre_token: count for pre_token, count in counts.items() if count > 1
        }
        lengths = [_encoded_length(encoder, pre_token) for pre_token in frequent]
        columns = hash_items(frequent).view(np.int64), list(frequent.values()), lengths
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in columns],
            ["hash", "uses", "length"],
        )

    sample = texts.sample(
        min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    ).repartition(_SAMPLE_TASKS)
    partition_counts = sample.mapInArrow(
        count_frequent_pre_tokens, "hash long, uses long, length long"
    ).toArrow()
    total_counts = partition_counts.group_by(["hash", "length"]).aggregate(
        [("uses", "sum")]
    )
    ranked = total_counts.sort_by([("uses_sum", "descending")])
    return LengthTable(
        ranked["hash"].to_numpy().view(np.uint64), ranked["length"].to_numpy(), bits
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    sample_rows: int = 10_000,
    table_bits: int = 20,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, both 0 for null or empty text.

    ``tokenizer_file`` is a ``.json`` file from the ``tokenizers`` package or a SentencePiece ``.model``.
    No truncation, padding or special tokens are applied; special tokens already in the text are counted
    as the tokenizer counts them. A sample of about ``sample_rows`` texts populates a lookup table of
    ``2 ** table_bits`` slots. Sampling affects only performance: table misses fall back to the worker cache.
    """
    path = Path(tokenizer_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"a tokenizer must be a .json or .model file, not {path.name}")
    load_encoder = partial(
        JsonEncoder if path.suffix == ".json" else PieceEncoder, path.read_bytes()
    )
    table = _build_length_table(
        documents.select(text_bytes(text_col).alias("text")),
        load_encoder,
        sample_rows,
        table_bits,
    )
    get_counter = cache_per_worker(
        documents.sparkSession, partial(_TwoTierTokenCounter, load_encoder, table)
    )
    schema = "n_bytes long, n_tokens long"
    return with_struct_fields(
        documents,
        apply_batched_udf(
            lambda data: (len(data), get_counter().count(data)),
            schema,
            text_bytes(text_col),
        ),
    )
