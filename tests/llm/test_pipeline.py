"""The corpus pipeline on made-up rows: each stage takes what it should and leaves the rest."""

import random

import corpus_pipeline
import pytest

LINES = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
         "benchmark": "item_id long, text string"}


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(99_991)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    passage = words(5000, 20)
    docs = [(i, words(i), "en", f"s{i % 3}", 0) for i in range(200)]
    docs += [(i, f"{words(i)} zorpish", "en", "s0", 0) for i in range(200, 260)]  # made-up insult
    docs += [(300, words(7), "en", "s1", 0), (301, words(8) + " more", "en", "s1", 0), (302, f"{words(302)} {passage} end", "en", "s2", 0),
             (303, None, None, None, None), (304, "", "en", "s1", 0), (305, words(305, 30_000), "en", None, 0)]
    labels = [(i, 1, int(200 <= i < 260)) for i in range(0, 260, 2)] + [(1, None, None)]
    out = tmp_path_factory.mktemp("tables")
    for name, rows in (("documents", docs), ("labels", labels), ("benchmark", [(1, passage)])):
        spark.createDataFrame(rows, LINES[name]).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_stages(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns[:len(columns)] == columns
        seen.append([r["doc_id"] for r in docs.collect()])
    toxic, near, clean, mixed, shards = seen
    everyone = set(range(260)) | set(range(300, 306))
    assert sorted(toxic) == sorted(everyone - set(range(200, 260)))
    assert set(toxic) - set(near) == {300, 301} and set(near) - set(clean) == {302}
    assert set(mixed) <= set(clean) and max(map(mixed.count, mixed)) == 2 and sorted(shards) == sorted(mixed)


def test_run_and_empty_tables(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).where("shard IS NULL").count() == 0
    for name in LINES:
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_repeated_ids_keep_one_row_of_each_class(spark, folder):
    rows = [(5, words(1)), (5, words(1)), (5, words(2)), (3, words(2) + " more"), (5, words(3)), (None, words(3)), (6, words(4)), (2, words(4))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted(map(tuple, kept)) == sorted([(5, words(1)), (3, words(2) + " more"), (5, words(3)), (2, words(4))])


def test_benchmark_passages_go_by_row(spark, folder):
    passage = words(5000, 20)
    rows = [(5, f"{words(1)} {passage}"), (5, words(2)), (None, passage), (None, words(3)), (6, None), (7, ""), (5, words(2))]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], rows[3], rows[4], rows[5], rows[6]]))
