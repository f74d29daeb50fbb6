"""Soft mixing: posteriors on texts not learned from, totals against targets."""

import random

import pytest
from pyspark.sql import functions as F

from catload import session
from catload.llm import mixing as M
from catload.sources.tables import read_table


def totals(rows):
    out = {}
    for r in rows:
        for domain, share in r["posteriors"].items():
            out[domain] = out.get(domain, 0) + r["n_tokens"] * r["rate"] * share
    return out


def test_languages_reach_their_targets(spark, tables):
    docs, labels = (read_table(spark, tables["sf0.1"], t) for t in ("documents", "labels"))
    mixed = M.language_mix(spark, tables["sf0.1"])
    rows = mixed.collect()
    assert len(rows) == docs.count()
    n_tokens, got = sum(r["n_tokens"] for r in rows), totals(rows)
    for domain, weight in M.LANGUAGE_TARGETS.items():
        assert got[domain] == pytest.approx(weight * n_tokens, rel=2e-3)
    assert sum(r["n_tokens"] * r["copies"] for r in rows) == pytest.approx(n_tokens, rel=0.05)
    unseen = mixed.join(docs.join(labels, "doc_id", "left_anti").where("n_chars > 200").select("doc_id", "lang"), "doc_id")
    assert unseen.agg(F.avg((F.expr("posteriors[lang]") > 0.5).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    rng = random.Random(1)
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    a, b = "red green blue grey".split(), "one two three four".split()
    rows = [(i, text(a if i % 4 else b, 20), "a" if i % 4 else "b") for i in range(200)]
    odd = [(200, None, None), (201, "", "a"), (None, text(a, 5), "a"), (202, " ".join((a + b) * 400), None), (1, text(a, 20), "z")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("rate", F.lit("x"))
    labelled = docs.select("text", F.col("lang").alias("domain"))
    rates = M.mixing_rates(docs, labelled, {"a": 1, "b": 1}).collect()
    assert len(rates) == len(rows) + len(odd)
    assert all(r["rate"] >= 0 for r in rates)
    got = totals(rates)
    assert got["a"] == pytest.approx(got["b"], rel=1e-2)
    mixed = next(r for r in rates if r["doc_id"] == 202)
    assert 0.2 < mixed["posteriors"]["a"] < 0.95
    once = M.take_mix(docs, docs.select("doc_id"), {"a": 1, "b": 1})
    assert once.columns == docs.columns
    kept = [r["doc_id"] for r in once.collect()]
    assert all(i in kept for i in range(0, 200, 4))
    assert 20 < sum(i % 4 > 0 for i in kept) < 90
    # No rate can bring tokens into a domain without documents.
    assert all(r["rate"] >= 0 for r in M.mixing_rates(docs, labelled, {"a": 1, "none": 1}).collect())
    assert M.mixing_rates(docs.limit(0), labelled.limit(0), {"a": 1, "b": 1}).count() == 0


def test_scarce_language_does_not_shrink_the_mix(spark):
    import corpus_pipeline

    rng = random.Random(2)
    words = {"en": "the of and that with", "fr": "le des est dans une", "de": "der und das nicht ein", "es": "el los para como pero"}
    langs = ["en"] * 400 + ["fr"] * 100 + ["de"] * 100 + ["es"] * 6
    rows = [(i, " ".join(rng.choice(words[lang].split()) for _ in range(40)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "0 AS _copies", "0 AS col", "0 AS rate")
    folder = session.run_dir(spark, "test")
    docs.select("doc_id").write.parquet(f"{folder}/labels.parquet")
    mixed = corpus_pipeline.mix_languages(spark, docs, folder)
    assert mixed.columns == docs.columns
    n = {r["lang"]: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert sum(n.values()) == pytest.approx(len(rows), rel=0.1)
    assert all(n[lang] / len(rows) == pytest.approx(share, abs=0.04) for lang, share in M.LANGUAGE_TARGETS.items())


def test_very_long_run_of_long_words(spark):
    docs = spark.createDataFrame([(1, "unmistakable " * 100_000, "a"), (2, "red green blue", "a"), (3, "one two three", "b")], "doc_id long, text string, domain string")
    model = M.word_model(docs, ["a", "b"])
    got = {r["doc_id"]: r for r in M.domain_posteriors(docs, *model).collect()}
    assert got[1]["n_tokens"] == 100_000 and got[1]["posteriors"][0] == pytest.approx(2 / 3, abs=1e-3)
    assert got[2]["posteriors"][0] > 0.9 and got[3]["posteriors"][1] > 0.9
