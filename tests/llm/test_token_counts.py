"""Token counts equal those of whole texts, for every tokenizer file of the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest

from product_signals.llm import queries, text_parts, token_counts

# Made-up texts: signs, spaces and letters that tokenizers treat in their own ways, in every order.
PIECES = ["word", "Word", " ", "  ", "\n", "\t ", " ", " ", "\u0085", "é", "é", "́", "ß", "Σ", "ΟΔΟΣ", "12", "3.5", "'s", "'", "don't", ",", ".", "...", "?!",
          "<|endoftext|>", "<|startoftext|>", "漢字", "한", "😀", "-", "a" * 40, "İ", "\r\n", "\x00", ",̸"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_parts_add_up_to_whole_texts(name):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(4000)] + [None, "", " ", "x" * 30_000, "some words " * 9000]
    counter, encoder = token_counts.PartCounter(path), text_parts.PartEncoder(path, known_parts=500)
    whole = [counter.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = [n for b in text_parts.blocks(pa.array(texts), 5000) for n in counter.count(b).tolist()]
    assert [t for t, n, ids in zip(texts, got, whole, strict=True) if n != len(ids)] == []
    ids, starts = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == whole


def test_documents(spark, odd_dir):
    docs = queries.table(spark, odd_dir, "documents").select("doc_id", "text").collect()
    tokenizer = token_counts.PartCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer
    want = [(r["doc_id"], len((r["text"] or "").encode()), n := len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids), n > 2048) for r in docs]
    assert sorted(tuple(r) for r in queries.token_counts_of_documents(spark, odd_dir).collect()) == sorted(want)


def test_empty_table_and_clashing_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.createDataFrame([("one two", 1), ("one two", 2), (None, 3)], "text string, n_tokens long")
    assert [r[0] for r in rows.select(token_counts.count_tokens("text", path)).collect()] == [2, 2, 0]
    assert rows.limit(0).select(token_counts.count_tokens("text", path)).count() == 0
