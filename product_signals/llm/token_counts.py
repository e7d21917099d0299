"""Numbers of tokens of whole texts, without keeping the tokens.

Texts go through an Arrow function in blocks of equal bytes and are cut at safe places
(``text_parts``); only the number of ids of each distinct part is remembered and added up.

Defined cases: NULL and empty texts have no tokens; strings of special tokens inside a text count as
the library counts them by default; repeated rows count alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from . import text_parts


class PartCounter(text_parts.PartEncoder):
    def remembered(self, ids: list[int]) -> int:
        return len(ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        parts, places, starts = text_parts.cut(texts)
        lengths = np.array(self.look_up(parts), np.int64)
        before = np.concatenate([[0], np.cumsum(lengths[places])]) if len(places) else np.zeros(1, np.int64)
        return before[starts[1:]] - before[starts[:-1]]


@lru_cache(maxsize=1)
def _counter(path: str) -> PartCounter:
    """The counter that the tasks of one worker share."""
    return PartCounter(path)


def count_tokens(text: str | Column, tokenizer_file: str) -> Column:
    """The number of tokens of each text, for a tokenizer file that every executor reads under this path."""
    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer_file)
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *[counter.count(b) for b in text_parts.blocks(texts)]]), pa.int64())
    return counted(text)
