"""Fingerprints and their links against plain Python over all pairs."""

import random

import numpy as np
import xxhash

from catload.llm import simhash as S
from tests.test_graph import union_find


def plain_simhash(text):
    words = []
    for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" "):
        if w:
            words.append(w)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = ["A b\tc  D e\nf É", "one", "", None, " \n", "x y z", "é É É é é", "w " * 70_000, "a b c d a b c d a b c d"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: r[1] & (2**64 - 1) for r in rows.select("doc_id", S.fingerprint(rows["text"])).collect()}
    assert got == {i: plain_simhash(t) for i, t in enumerate(texts)}


def test_words_within_two_flips_share_a_codeword():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 500)
    for _ in range(20):
        flips = [sum(1 << int(b) for b in set(rng.integers(0, 23, 2))) for _ in words]
        for a, b in zip(S.nearby_codewords(words, 23)[0], S.nearby_codewords(words ^ np.array(flips), 23)[0]):
            assert set(a.tolist()) & set(b.tolist())


def test_components_match_all_pairs(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for centre in (0, 2**64 - 1, *list(prints)[:20]):  # chains and dense groups of close fingerprints
        at = centre
        for _ in range(40 if centre in (0, 2**64 - 1) else 8):
            for b in rng.sample(range(64), rng.choice((1, 2, 4, 5))):
                at ^= 1 << b
            prints.add(at)
            at = centre if rng.random() < 0.6 else at
    prints = sorted(prints)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = [(a, b) for a, x in zip(signed, prints) for b, y in zip(signed, prints) if a < b and (x ^ y).bit_count() <= 4]
    got = {r["fp"]: r["root"] for r in S.fingerprint_components(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()}
    assert got == union_find(links)


def test_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(1, base, "x"), (2, base + " end", "y"), (3, base, None), (7, None, "x"), (5, "  ", "x"), (9, "quite another text than the others", "x"),
            (9, "quite another text than the others", "x"), (None, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string").withColumnRenamed("fp", "component_id")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in S.near_duplicates(docs).collect())
    assert got == [(0, 1), (1, 1), (2, 1), (3, 1), (5, 5), (7, 5), (9, 9), (9, 9)]
    kept = S.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 9]
    assert S.near_duplicates(docs.limit(0)).collect() == []
