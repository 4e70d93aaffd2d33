"""Terms of texts: lower-cased runs of ASCII letters, optionally digits, and all non-ASCII characters."""

from __future__ import annotations

from collections import Counter

LETTERS = bytes(range(ord("a"), ord("z") + 1))
DIGITS = b"0123456789"
#: Characters split at a time, so that a very long text never stands in memory as a list of words.
CHUNK = 1 << 20


def cleaner(kept: bytes) -> bytes:
    """A table for ``bytes.translate``: A-Z lower-cased, ASCII other than ``kept`` blank, the rest as it is."""
    table = bytearray(i if i >= 128 or i in kept else ord(" ") for i in range(256))
    table[ord("A") : ord("Z") + 1] = LETTERS
    return bytes(table)


WORDS = cleaner(LETTERS)
WORDS_AND_NUMBERS = cleaner(LETTERS + DIGITS)


def count_terms(text: bytes | None, table: bytes) -> Counter[bytes]:
    """How often each term stands in the whole UTF-8 ``text``; null and blank texts have none."""
    clean = (text or b"").translate(table)
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(clean):
        end = clean.find(b" ", start + CHUNK)
        end = len(clean) if end < 0 else end
        counts.update(clean[start:end].split())
        start = end
    return counts
