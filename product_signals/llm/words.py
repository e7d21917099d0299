"""Words as the text operators see them: runs of ASCII letters and digits and of any other
character beyond ASCII, with A-Z lower-cased. Everything else separates words."""

from __future__ import annotations

# Byte by byte over UTF-8: letters fold to lower case, digits and non-ASCII bytes stay, the rest is a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in order, as UTF-8; NULL and empty texts have none."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []
