"""How the operators split a text into words."""

from __future__ import annotations

#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
_WORD_BYTES = bytes(ord(c.lower()) if (c := chr(i)).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 ``text``: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split() if text else []
