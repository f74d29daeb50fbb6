"""Quality scores: accuracy on held-out rows, and odd rows."""

import random

import numpy as np

from catload.llm import quality as Q
from catload.sources.tables import read_table


def test_held_out_accuracy(spark, tables):
    scored = Q.score_documents(spark, tables["sf0.1"]).join(read_table(spark, tables["sf0.1"], "labels"), "doc_id")
    rows = scored.where("held_out").select("quality", "score", "predicted").toPandas()
    assert len(rows) > 1000
    hit = rows["quality"] == rows["predicted"]
    assert hit[rows["quality"] == 1].mean() > 0.97
    assert hit[rows["quality"] == 0].mean() > 0.9
    assert ((rows["score"] >= 0.5) == (rows["predicted"] == 1)).all()


def test_preferences_order_scores():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3))
    good = x[:, 0] + 0.1 * rng.normal(size=400) > 0.8
    model = Q.fit_preferences(x, good)
    assert ((model.scores(x) >= model.threshold) == good).mean() > 0.93
    assert abs(model.weights[0]) > 5 * abs(model.weights[1])


def test_odd_rows(spark):
    rng = random.Random(0)
    text = lambda mark: " ".join(rng.choice("abcdefgh") * 3 + mark for _ in range(30))
    rows = [(i, text("" if i % 2 else "%%"), i % 2) for i in range(90)] + [(90, None, 1), (91, "", None), (None, "x", 1), (92, "w " * 100_000, None), (1, "aaa bbb", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = Q.keep_good(docs.withColumnRenamed("quality", "score"), docs.select("doc_id", "quality"))
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == ["doc_id", "text", "score"]
    assert {i for i in range(90) if i % 2} <= ids and not ids & set(range(0, 90, 2))
    nothing = docs.select("doc_id", "quality").limit(0)
    assert Q.keep_good(docs, nothing).count() == len(rows)
    assert Q.keep_good(docs.limit(0), nothing).count() == 0
