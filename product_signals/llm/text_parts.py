"""Texts cut into parts that a tokenizer encodes alike alone and in place.

Cuts lie before white space that follows a visible character, and between an ASCII letter and a comma
or full stop: tokenizers that split texts into words, numbers and signs never join characters across
them, whether they drop white space or begin a word with it. Texts without such a place stay whole.
Most parts come again and again, so each distinct one is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20  # of text cut at once; a longer text is a block by itself
BATCH_BYTES = 1 << 11  # of parts encoded as one text
KNOWN_PARTS = 1_000_000  # remembered by a worker

# By byte: bit 0 for a visible character and the white space that may follow it, bit 1 for a letter and the sign after it.
_AFTER = np.array([(b > 32) + 2 * (b < 128 and chr(b).isalpha()) for b in range(256)], np.uint8)
_BEFORE = np.array([(b == 32 or 9 <= b <= 13) + 2 * (b in b",.") for b in range(256)], np.uint8)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """``texts`` in consecutive slices of about ``size`` bytes each."""
    total = np.cumsum([0, *(pc.binary_length(texts).fill_null(0).to_pylist())])
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(total, total[first] + size, side="right")) - 1)
        yield texts.slice(first, end - first)
        first = end


def cut(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct parts of ``texts``, the number of the part at every place, and the place where each text begins
    (with the end of the last one). NULL and empty texts have no parts."""
    encoded = [t.encode("utf-8", "replace") if t else b"" for t in texts.to_pylist()]
    joined = b"".join(encoded)
    starts = np.cumsum([0, *map(len, encoded)])
    if not joined:
        return [], np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    data = np.frombuffer(joined, np.uint8)
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = _AFTER[data[:-1]] & _BEFORE[data[1:]] > 0
    begins[starts] = True
    offsets = np.flatnonzero(begins)
    parts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined)])
    found = parts.dictionary_encode()
    return found.dictionary.to_pylist(), found.indices.to_numpy().astype(np.int64), np.searchsorted(offsets, starts)


def by_bytes(parts: list[str], size: int = BATCH_BYTES) -> Iterator[list[str]]:
    """``parts`` in lists of about ``size`` characters."""
    batch, held = [], 0
    for part in parts:
        batch.append(part)
        held += len(part)
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class PartEncoder:
    """A tokenizer of the tokenizers library that remembers what it makes of each part."""

    def __init__(self, path: str, known_parts: int = KNOWN_PARTS):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known_parts = known_parts
        self.known: dict = {}

    def remembered(self, ids: list[int]):
        """What is kept of a part's ids: all of them, as little-endian 32-bit integers."""
        return np.array(ids, "<u4").tobytes()

    def look_up(self, parts: list[str]) -> list:
        """What is remembered of each of the distinct ``parts``."""
        if len(self.known) + len(parts) > self.known_parts:
            self.known.clear()
        new = [p for p in parts if p not in self.known]
        # Parts with white space in front, and a visible end, are parts of the text they make together too.
        joined = [p for p in new if p[0] in " \n\t\r" and not p[-1].isspace()]
        for batch in by_bytes(joined):
            encoding = self.tokenizer.encode("".join(batch), add_special_tokens=False)
            ends = np.cumsum([len(p) for p in batch])
            ids, places = encoding.ids, np.searchsorted([first for first, _ in encoding.offsets], ends).tolist()
            self.known.update((p, self.remembered(ids[a:b])) for p, a, b in zip(batch, [0, *places], places))
        for part in set(new).difference(joined):
            self.known[part] = self.remembered(self.tokenizer.encode(part, add_special_tokens=False).ids)
        return [self.known[p] for p in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one row, and the place where each text begins (with the end of the last one)."""
        parts, places, starts = cut(texts)
        held = self.look_up(parts)
        lengths = np.array([len(h) // 4 for h in held], np.int64)
        begins, sizes = (np.cumsum(lengths) - lengths)[places], lengths[places]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(b"".join(held), "<u4")
        return ids[np.repeat(begins - before[:-1], sizes) + np.arange(before[-1])], before[starts]
