"""Token ids of a corpus on disk as directly addressable codes.

Documents are encoded in order of their id and written in segments, one Parquet row each. A
segment splits every id into chunks of eight bits: the first level holds the lowest chunk of
every id, the next level the next chunk of the ids that have more, and so on. A bitmap per level
marks the ids that go on, and a directory of counts gives the rank of any bit, so that a single
token is found without decoding its neighbours.

Segments are written by Spark's own committer, so lost tasks leave nothing behind.

Defined cases: NULL and empty texts have only the end id; NULL ids come first; an empty table
gives an empty store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from . import text_parts

CHUNK_BITS = 8
RANK_EVERY = 512  # bits between two entries of a rank directory
SEGMENT_TOKENS = 1 << 16  # a segment ends with the document that reaches this
END_ID = 2

LEVELS = "levels array<struct<chunks:binary,more:binary,ranks:binary>>"


def encode_segment(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids`` (non-negative integers)."""
    levels, rest = [], np.asarray(ids, dtype=np.uint64)
    while len(rest) or not levels:
        more = rest >> np.uint64(CHUNK_BITS) > 0
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_EVERY), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        levels.append({"chunks": (rest & np.uint64((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": (np.cumsum(counts) - counts).astype("<u4").tobytes()})
        rest = rest[more] >> np.uint64(CHUNK_BITS)
    return levels


def decode_segment(levels: Iterable[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids, at = None, None
    for k, level in enumerate(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if ids is None:
            ids, at = chunks, np.arange(len(chunks))
        else:
            ids[at] |= chunks << np.uint32(k * CHUNK_BITS)
        at = at[np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)]
    return ids if ids is not None else np.zeros(0, np.uint32)


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at ``position``, reading one chunk and one directory entry per level."""
    token = 0
    for k, level in enumerate(levels):
        token |= level["chunks"][position] << (k * CHUNK_BITS)
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> bit & 1:
            break
        entry = position // RANK_EVERY
        first = entry * RANK_EVERY // 8
        between = int.from_bytes(level["more"][first:byte], "little").bit_count()
        position = (int.from_bytes(level["ranks"][4 * entry:4 * entry + 4], "little") + between
                    + (level["more"][byte] & ((1 << bit) - 1)).bit_count())
    return token


@lru_cache(maxsize=1)
def _encoder(path: str) -> text_parts.PartEncoder:
    """The encoder that the tasks of one worker share."""
    return text_parts.PartEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode ``docs`` in ascending order of ``key`` and write the store to the new folder ``path``.

    ``tokenizer_file`` is a file of the tokenizers library (see ``text_parts`` for what it may join);
    every executor reads it under this path.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, held, n_held, part, segment, first = _encoder(tokenizer_file), [], 0, 0, 0, 0

        def closed() -> pd.DataFrame:
            ids = np.concatenate([i for _, i in held])
            return pd.DataFrame({"part": [part], "segment": [segment], "first_token": [first], "n_tokens": [len(ids)],
                                 "keys": [[k for k, _ in held]], "lengths": [[len(i) for _, i in held]],
                                 "levels": [encode_segment(ids)]})
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            keys = iter(batch["key"])
            for texts in text_parts.blocks(pa.array(batch["text"], pa.large_string(), from_pandas=True)):
                ids, starts = encoder.encode(texts)
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    k = next(keys)
                    held.append((None if pd.isna(k) else k, np.concatenate([ids[a:b], end])))
                    n_held += b - a + 1
                    if n_held >= segment_tokens:
                        yield closed()
                        first, segment, held, n_held = first + n_held, segment + 1, [], 0
        if held:
            yield closed()

    (rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
     .withColumn("part", F.spark_partition_id())
     .mapInPandas(run, f"part int, segment int, first_token long, n_tokens long, keys array<{key_type}>, lengths array<long>, {LEVELS}")
     .write.parquet(path))


def read_documents(spark: SparkSession, path: str, *, key: str = "doc_id") -> DataFrame:
    """What the store holds, a row per document: ``key``, start (tokens of all documents before it), n_tokens, ids_crc32."""
    stored = spark.read.parquet(path)
    key_type = stored.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = decode_segment(row.levels).astype("<u4"), np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({"part": row.part, "key": list(row.keys), "in_part": row.first_token + starts, "n_tokens": row.lengths,
                                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))  # one row per written partition
             .select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("tokens_before")))
    return (stored.select("part", "first_token", "keys", "lengths", "levels")
            .mapInPandas(run, f"part int, key {key_type}, in_part long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(parts), "part")
            .select(F.col("key").alias(key), (F.col("tokens_before") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32"))


def default_tokenizer() -> str:
    """The tokenizer file named by the environment: ``$TOKENIZER_DIR/word_bpe_49k.json``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
