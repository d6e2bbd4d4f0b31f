"""Mixing rates on small texts that the tests build."""

import numpy as np
from pyspark.sql import functions as F

from tally.llm.mixing import copies, domain_posteriors, fit_domains, mixing_rates, solve_rates

SCHEMA = "doc_id long, text string, domain string, rate string"
SHARES = {"law": 0.5, "news": 0.3, "code": 0.2}


def _docs(spark, sizes=(100, 300, 200)):
    rng = np.random.default_rng(0)
    words = {"law": "court judge claim appeal", "news": "today report city mayor", "code": "loop index array null"}
    common = "the a of and to in is".split()
    rows = []
    for domain, n in zip(words, sizes):
        for _ in range(n):
            text = " ".join(rng.choice(words[domain].split() + common, rng.integers(20, 60)))
            rows.append((len(rows), text, domain, "x"))
    return spark.createDataFrame(rows, SCHEMA)


def test_expected_tokens_meet_the_targets(spark):
    docs = _docs(spark)
    found = mixing_rates(docs.drop("domain"), docs.filter("doc_id % 2 = 0"), SHARES).toPandas()
    assert (found.rate >= 0).all() and len(found) == 600
    mass = {d: sum(r * n * p[d] for r, n, p in zip(found.rate, found.n_tokens, found.domains)) for d in SHARES}
    for domain, share in SHARES.items():
        assert abs(mass[domain] / sum(mass.values()) - share) < 0.003
    law = found[found.doc_id < 100]
    assert abs((law.rate * law.n_tokens).sum() / law.n_tokens.sum() - 1) < 0.05


def test_scarce_domains_are_repeated_and_absent_ones_reported(spark):
    labelled = _docs(spark)
    found = mixing_rates(_docs(spark, (100, 300, 4)), labelled, SHARES).toPandas()
    mass = {d: sum(r * n * p[d] for r, n, p in zip(found.rate, found.n_tokens, found.domains)) for d in SHARES}
    for domain, share in SHARES.items():
        assert abs(mass[domain] / sum(mass.values()) - share) < 0.003
    assert found.rate.max() > 5 and not found.missing[0]
    missing = mixing_rates(_docs(spark, (100, 300, 0)), labelled, SHARES | {"poems": 0.1}).first().missing
    assert set(missing) == {"code", "poems"} and missing["code"] > 0.9


def test_posteriors_follow_the_text(spark):
    docs = _docs(spark)
    found = {r.doc_id: r for r in mixing_rates(docs, docs.filter("doc_id % 2 = 0"), SHARES).collect()}
    right = sum(max(found[r.doc_id].domains, key=found[r.doc_id].domains.get) == r.domain
                for r in docs.filter("doc_id % 2 = 1").collect())
    assert right >= 295


def test_odd_rows(spark):
    docs = _docs(spark)
    odd = spark.createDataFrame([(1, None, None, None), (None, "", None, None), (1, None, None, None),
                                 (5, "court " * 200_000, None, None)], SCHEMA)
    found = mixing_rates(odd, docs, SHARES).collect()
    assert sorted(r.n_tokens for r in found) == [0, 0, 0, 200_000]
    assert mixing_rates(docs.limit(0), docs, SHARES).count() == 0
    assert {r.rate for r in mixing_rates(docs, docs.limit(0), SHARES).collect()} == {1.0}


def test_copies_meet_the_rate_on_average(spark):
    rows = spark.range(20_000).select(copies(F.lit(1.3), "id").alias("n"))
    assert {r.n for r in rows.distinct().collect()} == {1, 2}
    assert abs(rows.agg(F.avg("n")).first()[0] - 1.3) < 0.01


def test_few_labelled_texts_set_no_terms_apart(spark):
    docs = _docs(spark)
    whole = set(fit_domains(docs)[1])
    for few in (1, 3):
        code = docs.filter("domain = 'code'").limit(few)
        bare, weights = fit_domains(docs.filter("domain <> 'code'").unionByName(code))
        assert len(bare) == 3 and set(weights) <= whole


def test_each_text_is_split_once_into_words_and_once_into_shapes(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "")], "key long, text string")
    rows = domain_posteriors(docs, {"a": -1.0, "b": -1.0}, {"one": [1.0, 0.0]})
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2


def test_few_rows_in_many_parts_are_read_in_few_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 100, 1, 5 * cores).select(
        F.lit(10).alias("n_tokens"), F.when(F.col("id") < 50, F.array(F.lit(0.9), F.lit(0.1))).otherwise(
            F.array(F.lit(0.2), F.lit(0.8))).alias("domains"))
    rated, missed = solve_rates(rows, [0.6, 0.4])
    assert rated.rdd.getNumPartitions() == cores
    assert rated.count() == 100 and missed == [0.0, 0.0]


def test_rare_domains_meet_their_targets_in_few_passes(spark, monkeypatch):
    # Most texts belong to the rare domains only a little, so many rates reach zero.
    rng = np.random.default_rng(9)
    odds = np.exp(rng.normal([4, 0, 0], 3, (300, 3)))
    parts, sizes = odds / odds.sum(axis=1, keepdims=True), rng.integers(5, 500, 300)
    rows = spark.createDataFrame(list(zip(sizes.tolist(), parts.tolist())), "n_tokens long, domains array<double>")
    passes, agg = [], type(rows).agg
    monkeypatch.setattr(type(rows), "agg", lambda *args: passes.append(1) or agg(*args))
    rated, missed = solve_rates(rows.coalesce(1), [0.97, 0.02, 0.01])
    assert missed == [0.0] * 3 and len(passes) <= 12
    found = rated.toPandas()
    mass = (found.rate * found.n_tokens) @ np.array(found.domains.tolist())
    assert (found.rate >= 0).all() and np.allclose(mass / mass.sum(), [0.97, 0.02, 0.01], atol=3e-4)
