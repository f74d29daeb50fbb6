"""The conversation trie against one built turn by turn."""

import hashlib
import random

import pytest

from catload.llm import hot_keys
from catload.llm import prefix_trie as P


def plain(rows, conv_ids=()):
    convs = {c: [] for c in conv_ids if c is not None}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            convs.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for conv_id, turns in convs.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((conv_id, len(path) == d))
    found = set()
    for path, convs in members.items():
        under = [p for p in members if p[: len(path)] == path]
        children = {p[: len(path) + 1] for p in under if len(p) > len(path)}
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(c for c, last in convs if last))
        found.add((min(convs)[0], len(path), min(members[path[:-1]])[0] if path else None, len(convs), len(children),
                   sum(p not in inner for p in under), sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up(rng, n):
    """Invented turns: many conversations begin alike, one is long, some rows are odd."""
    rows = []
    for c in range(n):
        for turn in range(rng.choice((0, 1, 3, 6))):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", f"say {rng.choice('aab')} é"))
    rows += [(n, t, "user", "on and on") for t in range(60)] + [(n + 1, t, "user", "on and on") for t in range(45)]
    rows += [(n + 2, None, None, None), (n + 2, None, None, None), (n + 2, 0, "user", "x" * 5000), (n + 3, None, None, None), (n + 3, 0, None, "b"),
             (n + 3, 0, None, "a"), (None, 0, "user", "nobody's"), (-5, 1, "user", "say a é")]
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_matches_a_plain_trie(spark, monkeypatch, small):
    if small:  # components are cut in many rounds, and hot groups are split off
        monkeypatch.setattr(P, "COMPONENT_NODES", 6)
        monkeypatch.setattr(P, "BUCKET_NODES", 20)
        monkeypatch.setattr(hot_keys, "SMALL_GROUPS", 0)
        monkeypatch.setattr(hot_keys, "HOT_SHARE", 0.1)
    rows = made_up(random.Random(3), 40)
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(4)
    extra = [*range(40), 777, None]
    ids = spark.createDataFrame([(i,) for i in extra], "conv_id long")
    assert {tuple(r) for r in P.shared_beginnings(turns, ids).collect()} == plain(rows, extra)


def test_tables_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert P.shared_beginnings(turns).count() == 0
    ids = spark.createDataFrame([(4,), (9,)], "conv_id long")
    assert [tuple(r)[:7] for r in P.shared_beginnings(turns, ids).collect()] == [(4, 0, None, 2, 0, 1, 0)]
