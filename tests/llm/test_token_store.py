"""The token store: exact round trips of ids and of whole texts."""

import os
import zlib

import numpy as np
import pytest

from product_signals.llm import queries, token_store
from product_signals.session import new_work_dir


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**31], list(range(0, 300_000, 7)), [1] * 5000 + [70_000] * 3])
def test_segment_round_trip_and_single_tokens(ids):
    levels = token_store.encode_segment(np.array(ids, np.uint32))
    assert token_store.decode_segment(levels).tolist() == ids
    for at in {0, len(ids) // 2, len(ids) - 1, min(513, len(ids) - 1)} if ids else ():
        assert token_store.token_at(levels, at) == ids[at]


TEXTS = ["Plain words, and Ünïcode: don't 12 34", None, "", " \t\n", "a b c\u0085d", "é ́x <|endoftext|> y<|endoftext|>z",
         "ΣΑΣ ΟΔΟΣ.", "long " * 40_000, "!!!...---", "Plain words, and Ünïcode: don't 12 34"]


def test_store_equals_whole_text_encoding(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(token_store.default_tokenizer())
    docs = spark.createDataFrame([(i * 3 - 5, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, part int").repartition(4)
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(docs, path, token_store.default_tokenizer(), segment_tokens=1000)
    got = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r["doc_id"])
    start = 0
    for r, text in zip(got, TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_empty_table(spark):
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, token_store.default_tokenizer())
    assert token_store.read_documents(spark, path).count() == 0


def test_corpus(spark, sf0001):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [r["text"] for r in queries.table(spark, sf0001, "documents").orderBy("doc_id").collect()]
    got = sorted(queries.token_ids(spark, sf0001).collect(), key=lambda r: r["doc_id"])
    for r, e in zip(got, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert r["ids_crc32"] == zlib.crc32(np.array(e.ids + [2], "<u4").tobytes())
