"""Encode text to SentencePiece token ids and decode them, without a shuffle.

The ``sentencepiece`` package is used only to load the model and normalise text. Segmentation uses the
streaming search in ``viterbi``, and each worker caches token ids by pre-token.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from ledgerline.functions.columns import evaluate_once
from ledgerline.llm.pretokens import BOUNDARY_PATTERN, BoundedCache, pre_tokens
from ledgerline.llm.rows import named
from ledgerline.llm.tasks import apply_batched_udf, slice_batches, cache_per_worker
from ledgerline.llm.viterbi import Lattice

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceEncoder:
    """Encode text to token ids using a unigram or BPE model without user-defined symbols."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        vocab_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = (
            token_id
            for token_id in vocab_ids
            if not any(check(token_id) for check in special_checks)
        )
        self._ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in normal_ids
        }
        self._byte_ids = {
            _piece_byte_value(processor, i): i
            for i in vocab_ids
            if processor.is_byte(i)
        }

        scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        is_bpe = _is_bpe_model(processor)
        # User-defined symbols have a score of 0. The only other piece with that score is the first BPE merge.
        if sum(score >= 0 for score in scores.values()) > is_bpe:
            raise ValueError("models with user-defined symbols are not supported")
        self._lattice = Lattice(scores, is_bpe)
        can_encode_delimiters = bool(self._byte_ids) or self._ids.keys() >= set(" \n.,")
        self._can_cut = can_encode_delimiters and not any(
            map(BOUNDARY_PATTERN.search, self._ids)
        )

    def pre_tokens(self, text: str) -> Iterable[list[str]]:
        """Normalise the text and split it at boundaries shared by every possible segmentation."""
        normalised = self._model.normalize(text).replace(_SPACE_MARKER, " ")
        return pre_tokens(normalised) if self._can_cut else [[normalised]]

    def ids(self, pre_token: str) -> list[int]:
        """Return the token ids for one pre-token."""
        pieces = list(self._lattice.best_path(pre_token))
        ids = list(map(self._ids.get, pieces))
        return list(self._with_unknown(pieces)) if None in ids else ids

    def _with_unknown(self, pieces: list[str]) -> Iterator[int]:
        """Yield token ids, encoding each unknown run with byte fallback if available, or else one unknown id."""
        for in_vocab, run in groupby(pieces, self._ids.__contains__):
            if in_vocab:
                yield from map(self._ids.__getitem__, run)
            elif self._byte_ids:
                yield from map(self._byte_ids.__getitem__, "".join(run).encode())
            else:
                yield self._model.unk_id()

    def encode(self, text: bytes | None) -> np.ndarray | None:
        """Return the token ids for an entire text."""
        if text is None:
            return None
        chunks = self.pre_tokens(text.decode(errors="replace"))
        packed = (
            b"".join(map(self._packed_ids.__getitem__, chunk)) for chunk in chunks
        )
        return np.frombuffer(b"".join(packed), np.int32)

    @cached_property
    def _packed_ids(self) -> BoundedCache[str, bytes]:
        return BoundedCache(lambda pre_token: array("i", self.ids(pre_token)).tobytes())


class PieceDecoder:
    """Decode lists of token ids to text."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        vocab_ids = range(processor.get_piece_size())
        self._unknown = processor.unk_id()
        self._surfaces = pa.array(
            [_piece_surface_bytes(processor, token_id) for token_id in vocab_ids],
            pa.binary(),
        )
        self._is_silent = np.array(
            [processor.is_control(token_id) for token_id in vocab_ids]
        )
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARKER)
        self._has_added_space = [
            adds_dummy_prefix and processor.id_to_piece(i).startswith(_SPACE_MARKER)
            for i in vocab_ids
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return one decoded string per list of token ids."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = [
            surface[self._added_spaces(ids[start:end]) :].decode(errors="replace")
            for surface, start, end in zip(joined.to_pylist(), offsets, offsets[1:])
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        return next(
            (int(self._has_added_space[i]) for i in ids if not self._is_silent[i]), 0
        )


def _is_bpe_model(processor: SentencePieceProcessor) -> bool:
    """Detect BPE by probing unigram-only n-best encoding, since the package does not expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def _piece_byte_value(processor: SentencePieceProcessor, token_id: int) -> int:
    return int(processor.id_to_piece(token_id).strip("<>"), 16)


def _piece_surface_bytes(processor: SentencePieceProcessor, token_id: int) -> bytes:
    if processor.is_byte(token_id):
        return bytes([_piece_byte_value(processor, token_id)])
    if processor.is_control(token_id) or processor.is_unknown(token_id):
        return processor.decode([token_id]).encode()
    return processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ").encode()


def encode_pieces(
    documents: DataFrame, model_file: str, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column matching the SentencePiece encoder's output, without BOS or EOS ids.

    Null text produces null, and empty text produces an empty array. The model is read on the driver
    and broadcast to the executors.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession, partial(PieceEncoder, Path(model_file).read_bytes())
    )
    ids = apply_batched_udf(
        lambda text: get_encoder().encode(text),
        "array<int>",
        named(text).cast("binary"),
    )
    return documents.withColumn("token_ids", evaluate_once(ids))


def decode_pieces(
    encoded: DataFrame, model_file: str, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of token ids, preserving nulls.

    The output is the normalised text, so it differs from the original wherever that contained U+2581,
    the SentencePiece space marker. Null and out-of-vocabulary ids are decoded as the unknown id.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, partial(PieceDecoder, Path(model_file).read_bytes())
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_decoder().decode, slice_batches(batches))

    return encoded.withColumn(
        "decoded", evaluate_once(arrow_udf(decode, "string")(named(ids)))
    )
