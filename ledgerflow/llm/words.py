"""Numbering the words of long texts inside tasks, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK = 1 << 20


def byte_map(words: set[int], breaks: bytes = b"", mark: int = 32) -> bytes:
    """A table for ``bytes.translate``: A-Z become lower case, bytes of
    ``breaks`` become ``mark``, and those that are not in ``words`` a space."""
    lower = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return bytes(mark if b in breaks else b if b in words else 32 for b in lower)


class Numbers(dict):
    """Gives each new word the next free number."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``, split at spaces, about a megabyte at a time."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + CHUNK)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def numbered(text: bytes, numbers: Numbers) -> np.ndarray:
    """The number of every word of ``text`` in order."""
    parts = [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in _chunks(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)
