"""Splitting texts into words, on UTF-8 bytes."""

from __future__ import annotations

import pyarrow as pa

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
# Bytes of characters beyond ASCII stay, so their letters, marks and signs are word characters.
ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256))


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes, NULL as an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.lower().split()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, A-Z lower-cased."""
    return text.translate(ALPHANUMERIC).split()
