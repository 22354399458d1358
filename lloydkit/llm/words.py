"""Words of ASCII letters and digits and of all characters beyond ASCII, as bytes."""

from __future__ import annotations

_WORD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order, with A-Z and nothing else in lower case; null has none."""
    return text.translate(_WORD).split() if text else []
