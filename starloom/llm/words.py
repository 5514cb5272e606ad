"""Words of UTF-8 texts, read in slices so that a very long text needs little memory beside its own."""

from __future__ import annotations

from collections.abc import Iterator

SLICE = 1 << 20

#: ASCII letters become lower case; white space separates words.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
#: The same, and ASCII characters other than letters and digits separate words, too.
ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in PLAIN)


def word_slices(text: bytes | None, table: bytes, size: int = SLICE) -> Iterator[list[bytes]]:
    """The words of a text in order, as lists from slices of about ``size`` bytes; ``table`` is one of the above."""
    text = (text or b"").translate(table)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end
