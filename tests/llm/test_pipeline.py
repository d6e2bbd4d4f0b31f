"""The corpus pipeline on documents that the tests build from made-up words."""

import numpy as np
import pytest

import corpus_pipeline
from tally.llm.simhash import drop_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    words = {"aa": [f"lo{c}mi" for c in "abcdefghijklmnop"], "bb": [f"krug{c}ens" for c in "abcdefghijklmnop"]}
    rows = []
    for i in range(300):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, " ".join(rng.permutation(words[lang] * 2)), lang, "s", None))
    rows += [(1000 + i, rows[i][1], rows[i][2], None, None) for i in range(20)]
    rows += [(2000 + i, rows[i][1].replace(" ", "%% "), "bb", "s", None) for i in range(0, 20)]
    rows += [(3000, None, "aa", None, None), (3001, "12 34", None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder + "/documents.parquet")
    labels = [(i, 1, 0) for i in range(200)] + [(2000 + i, 0, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark, base):
    docs = spark.read.parquet(base + "/documents.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base).persist()
        assert after.columns == docs.columns
        seen.append({r.doc_id for r in after.select("doc_id").collect()})
        docs = after
    languages, quality, single, mixed = seen
    assert not languages & {3000, 3001} and set(range(300)) <= languages
    assert quality == {i for i in languages if i < 2000}
    assert single == set(range(300))
    assert len(mixed) > 280


def test_run_returns_ids(spark, base):
    found = corpus_pipeline.run(spark, base)
    assert found.columns == ["doc_id", "ids"]
    assert found.filter("size(ids) > 0").count() == found.count() > 280


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d", "k", None, 1), (3, "a b c d", "k", None, 1), (3, "a b c d", "k", None, 1),
            (None, "a b c d", "k", None, 1), (None, "x y z", None, None, 2), (9, None, None, None, 3)]
    found = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.n_chars) for r in found) == [(-1, 2), (3, 1), (9, 3)]
