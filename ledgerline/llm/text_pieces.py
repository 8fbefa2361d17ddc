"""Long texts in pieces, so that their words never stand in memory all at once."""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 1 << 20
#: For ``bytes.translate``: A to Z become a to z, all other bytes stay.
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at single spaces into pieces of about a megabyte."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end
