"""How texts are cut into the words that searching and decontamination compare."""

from __future__ import annotations

_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
#: Each UTF-8 byte: A-Z in lower case, other ASCII signs as a space, the rest as it is.
_KEPT = bytes(b if b in _LETTERS else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII digits and letters and of all characters beyond ASCII, with A-Z in lower case, in UTF-8."""
    return (text or "").encode().translate(_KEPT).split()
