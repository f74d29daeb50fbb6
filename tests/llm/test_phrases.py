"""Phrase matches against a plain scan of every window."""

import hashlib
import random
import re

from catload.llm import phrases as P


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def scan(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for at in range(max(min(len(item), 1), len(item) - 9)):
            window = item[at : at + 10]
            for i in range(len(doc) - len(window) + 1):
                if doc[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def test_matches_a_plain_scan(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["the", "of", "a", "École", "naïve", "x1", "rare", "word", "end"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice((9, 12, 25)))) for i in range(12)] + [(20, "Only"), (21, ""), (22, None), (23, "two Words"), (24, "the the the the the the the the the the the")]
    docs = [(i, text(40) + ", " + (rng.choice(items)[1] or "") + "!\n" + text(5)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "only"), (103, "two-words"), (104, "the " * 5000), (104, "the " * 30), (105, items[0][1].upper())]
    docs = [(i, t, "extra") for i, t in docs]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i, *scan(t, items)) for i, t, _ in docs)
    for documents, block in ((P.SEGMENT_DOCUMENTS, P.BLOCK_BYTES), (7, 300)):  # one block; small segments and several blocks
        monkeypatch.setattr(P, "SEGMENT_DOCUMENTS", documents)
        monkeypatch.setattr(P, "BLOCK_BYTES", block)
        got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in P.contamination(frame, benchmark).collect())
        assert got == want
    kept = P.drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {w[0] for w in want} - {w[0] for w in want if w[2]}
    assert P.contamination(frame, benchmark.limit(0)).agg({"n_hit": "max"}).first()[0] == 0
    assert P.contamination(frame.limit(0), benchmark).count() == 0


def test_proximity(spark):
    phrases = P.phrase_set([("a", "one two three four")])
    docs = spark.createDataFrame([(0, 0, "one two three four"), (1, 1, "one x two three four"), (2, 2, "one x x x x two three four"), (3, 3, "four")],
                                 "row_id long, doc_id long, text string")
    index = P.build_index(docs, phrases.vocabulary)
    near = {(r["row_id"], r["exact"]) for r in P.find_phrases(index, phrases, slop=1).collect()}
    assert near == {(0, True), (1, False)}
    assert {r["row_id"] for r in P.find_phrases(index, phrases).collect()} == {0}


def test_digest_of_items(spark, tables):
    rows = P.benchmark_overlap(spark, tables["sf0.001"]).collect()
    clean = [r for r in rows if not r["contaminated"]]
    assert clean and len(clean) < len(rows)
    assert {r["items_sha256"] for r in clean} == {hashlib.sha256(b"").hexdigest()}
