"""Split text at boundaries that no token spans, so each pre-token can be encoded once and cached."""

import re
from collections.abc import Callable, Iterator, Sized

# Character pairs that are safe to split between: a non-whitespace character followed by a space or
# newline, or an ASCII letter followed by a full stop or comma.
BOUNDARY_PATTERN = re.compile(r"\S[ \n]|[A-Za-z][.,]")

_PRE_TOKEN_PATTERN = re.compile(
    r"\s*+\w++(?<=[A-Za-z])(?=[ \n.,])|(?!\Z)\s*+(?:\S++(?:[^\S \n]\s*+)?)*+"
)
_CHUNK_CHARS = 1 << 18
_MAX_KEY_LENGTH = 64


def pre_tokens(text: str) -> Iterator[list[str]]:
    """Yield the text's pre-tokens, each with its leading whitespace, in batches of bounded size."""
    start = 0
    while start < len(text):
        boundary = BOUNDARY_PATTERN.search(text, start + _CHUNK_CHARS)
        end = boundary.start() + 1 if boundary else len(text)
        yield _PRE_TOKEN_PATTERN.findall(text, start, end)
        start = end


class BoundedCache[Key: Sized, Value](dict[Key, Value]):
    """Size-limited cache that computes values on a miss and stores them only for short keys.

    When full, it evicts the newest quarter of its entries, since keys seen early tend to be the most frequent.
    """

    def __init__(self, compute: Callable[[Key], Value], capacity: int = 500_000):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Key) -> Value:
        value = self._compute(key)
        if len(key) <= _MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[key] = value
        return value
