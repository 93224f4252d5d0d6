"""Streaming Viterbi search for the best segmentation of a text into vocabulary pieces.

The search reads one character at a time and keeps a window no longer than the longest piece. Once the
back-pointers of all boundaries in that window converge, later input cannot change the path up to that
point, so its pieces are emitted and dropped from the buffer. Backtracking runs when the buffer outgrows
the window.

A unigram vocabulary scores a path by the sum of its pieces' log-probabilities. Byte-pair encoding (BPE)
scores are merge ranks, which cannot be meaningfully summed. A path is the BPE encoding if and only if
every pair of adjacent pieces is unchanged when re-encoded in isolation. Rejecting all other transitions
leaves one path to each boundary, so the same search is exact for both vocabulary types.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

from ledgerline.llm.pretokens import BoundedCache

# Penalty that SentencePiece subtracts from the minimum score for an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


class Lattice:
    """Viterbi search over a vocabulary, given as a mapping from piece to score."""

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._prefixes = {
            piece[:end] for piece in scores for end in range(2, len(piece) + 1)
        }
        self._longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._windows = BoundedCache(self._narrowed, capacity=100_000)
        self._stays_apart = BoundedCache(self._survives_merging)

    def best_path(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the best segmentation of a character stream. Unknown characters are emitted individually."""
        windows = self._windows
        is_valid_pair = self._stays_apart
        # Last piece and score of the best path to each boundary, starting at the last committed boundary.
        last_pieces, path_scores = [""], [0.0]
        window, flush_threshold = "", self._longest
        for character in characters:
            window, suffix_pieces = windows[window + character]
            if self._merges:
                for piece in suffix_pieces:
                    if is_valid_pair[last_pieces[-len(piece)], piece]:
                        break
                else:
                    piece = character
            else:
                candidates = {
                    p: path_scores[-len(p)] + self._scores.get(p, self._unknown)
                    for p in (*suffix_pieces, character)
                }
                piece = max(candidates, key=candidates.get)
                path_scores.append(candidates[piece])
            last_pieces.append(piece)
            if len(last_pieces) > flush_threshold:
                common_boundary = _find_common_boundary(
                    last_pieces,
                    {
                        len(last_pieces) - 1 - len(suffix)
                        for suffix in self._begun(window)
                    },
                )
                yield from _backtrack(last_pieces, common_boundary)
                del last_pieces[:common_boundary], path_scores[:common_boundary]
                # Backtrack less often when paths are slow to converge, to keep the search linear.
                flush_threshold = max(
                    len(last_pieces) + (len(last_pieces) - 1) // self._longest,
                    self._longest,
                )
        yield from _backtrack(last_pieces, len(last_pieces) - 1)

    def _begun(self, text: str) -> list[str]:
        """Return the suffixes of ``text`` that are a prefix of some piece, longest first, then its last character."""
        return [
            text[start:]
            for start in range(len(text) - 1)
            if text[start:] in self._prefixes
        ] + [text[-1]]

    def _narrowed(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the trailing window of ``text`` and the multi-character pieces that end there."""
        suffixes = self._begun(text)
        return suffixes[0], tuple(
            piece for piece in suffixes[:-1] if piece in self._scores
        )

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        symbols = list("".join(pair))
        while ranks := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            if (best_rank := max(ranks)) == -math.inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == [piece for piece in pair if piece]


def _find_common_boundary(last_pieces: list[str], boundaries: set[int]) -> int:
    """Return the latest boundary shared by the best paths to all of ``boundaries``."""
    while len(boundaries) > 1:
        latest = max(boundaries)
        boundaries.remove(latest)
        boundaries.add(latest - len(last_pieces[latest]))
    return boundaries.pop()


def _backtrack(last_pieces: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(last_pieces[boundary])
        boundary -= len(last_pieces[boundary])
    return pieces[::-1]
