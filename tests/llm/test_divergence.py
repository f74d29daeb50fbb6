"""Quality rules: counts against plain Python, verdicts on odd texts."""

import math
import random
import re
from collections import Counter

from catload.llm import divergence as D


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit)


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    usual = lambda n: " ".join(rng.choice(["the", "of", "and", "house", "river", "walks", "slowly", "green", f"w{rng.randrange(999)}"]) for _ in range(n))
    texts = [usual(80) for _ in range(60)]
    odd = [None, "", "one", usual(9), usual(12) + "\n" + usual(12), "a b c d e f a b c d e f g", "same line here now\n" * 9, " \n \n", "é 漢 🙂 " * 4,
           usual(70).upper(), " ".join(w + "%%%" for w in usual(70).split()), "a a a a a a a a a a a", "x\n\ny\r\nx\n"]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(100 + i, t, "en") for i, t in enumerate(odd)] + [(200, usual(60), None), (200, usual(60), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS n_words")
    got = D.divergence(docs).collect()
    counts = lambda r: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
    assert sorted((r["doc_id"], *counts(r)) for r in got) == sorted((i, *plain(t)) for i, t, _ in rows)
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert set(range(60)) | {200} <= kept
    assert not kept & {100, 101, 102, 109, 110, 111}
    assert D.divergence(docs.limit(0)).count() == 0


def shares(counts, total):
    return {k: n / total for k, n in counts.items()} if total else {}


def distance(p, q):
    half = lambda a, b: sum(x * math.log2(2 * x / (x + b.get(k, 0))) for k, x in a.items() if x > 0)
    return math.sqrt(max(0, (half(p, q) + half(q, p)) / 2))


def classes(text):
    text = text or ""
    found = Counter("upper" if "A" <= c <= "Z" else "digit" if "0" <= c <= "9" else "symbol" if c in "#*$%&|<>" else "blank" if c in " \t\n\v\f\r"
                    else "mark" if "!" <= c <= "~" and not c.isalnum() else "other" for c in text)
    return found, len(text)


def test_distances_on_shuffled_rows(spark):
    rng = random.Random(5)
    words = ["the", "of", "and", "in", "to", "is", "zwischen", *(f"thing{i}" for i in range(300))]
    rows = [(i, " ".join(rng.choice(words[: rng.choice((40, 300))]) for _ in range(rng.randrange(60, 90))), rng.choice(("en", "de"))) for i in range(120)]
    rows.append((500, " ".join(f"Uncommonly{i}," for i in range(70)), "en"))  # no common word at all
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(13)
    want = {}
    for lang in ("en", "de"):
        texts = {i: t.split() for i, t, x in rows if x == lang}
        counted = Counter(w for t in texts.values() for w in t)
        top = dict(sorted(counted.items(), key=lambda c: (-c[1], c[0]))[: D.COMMON_WORDS])
        binned = lambda ws: Counter(w if w in top else None for w in ws)
        all_words = [w for t in texts.values() for w in t]
        q = shares(binned(all_words), len(all_words))
        sums = [classes(t) for _, t, x in rows if x == lang]
        q_class = shares(sum((c for c, _ in sums), Counter()), sum(n for _, n in sums))
        for i, t, x in rows:
            if x == lang:
                want[i] = distance(shares(*classes(t)), q_class), distance(shares(binned(texts[i]), len(texts[i])), q)
    for r in D.divergence(docs).collect():
        near = want[r["doc_id"]]
        assert math.isclose(r["class_distance"], near[0], abs_tol=1e-6) and math.isclose(r["common_distance"], near[1], abs_tol=1e-6)
        assert r["kept"] == (not r["base_failed"] and near[0] <= D.MAX_CLASS_DISTANCE and near[1] <= D.MAX_COMMON_DISTANCE)


def test_neither_words_nor_texts_are_stored(spark, monkeypatch):
    kept = {}
    stored = D.stored
    monkeypatch.setattr(D, "stored", lambda df, label: kept.setdefault(label, stored(df, label)))
    docs = spark.createDataFrame([(1, "the house by the river", "en"), (2, None, None)], "doc_id long, text string, lang string")
    assert D.divergence(docs).count() == 2
    assert {t for _, t in kept["text-counts"].drop("lang").dtypes} <= {"bigint", "double"}
