"""Feed profiles and product graphs, against brute force over the same rows."""

from collections import Counter, defaultdict

import pytest

from catload.jobs import common as C
from catload.jobs import feed
from catload.schema import DATA_COLUMNS, DECLARED_KEYS, LIST_FIELDS
from tests import reference_model as M

FOLDERS = ["odd", "sf0.01"]


def _objects(spark, folder):
    rows = C.lines(spark, folder).select("seq", "source_file", "line_no", "raw", "fetched_at").orderBy("seq").collect()
    out = []
    for r in rows:
        status, rec = M.load(r["raw"])
        out.append((r, status, rec))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_infer_union_schema(spark, tables, name):
    counts, nulls, kinds = Counter(), Counter(), defaultdict(set)
    for _, status, rec in _objects(spark, tables[name]):
        if status == "object":
            for k, v in rec.items():
                counts[k] += 1
                nulls[k] += v is None
                kinds[k].add(M.kind(v))
    got = {r["key"]: r for r in feed.infer_union_schema(spark, tables[name]).collect()}
    assert set(got) == set(counts)
    for k, r in got.items():
        assert (r["n_records"], r["n_null"], r["kinds"], r["declared"]) == (counts[k], nulls[k], sorted(kinds[k]), k in DECLARED_KEYS)


@pytest.mark.parametrize("name", FOLDERS)
def test_field_kind_profile(spark, tables, name):
    want = {k: Counter() for k in DECLARED_KEYS}
    n_objects = 0
    for _, status, rec in _objects(spark, tables[name]):
        if status == "object":
            n_objects += 1
            for k in DECLARED_KEYS:
                want[k][M.kind(rec.get(k), k in rec) or "absent"] += 1
    for r in feed.field_kind_profile(spark, tables[name]).collect():
        w = want[r["field"]]
        assert [r[f"n_{t}"] for t in ("absent", "null", "string", "number", "boolean", "array", "object")] == [
            w[t] for t in ("absent", "null", "string", "number", "boolean", "array", "object")]
        assert sum(r[f"n_{t}"] for t in ("absent", "null", "string", "number", "boolean", "array", "object")) == n_objects


@pytest.mark.parametrize("name", FOLDERS)
def test_unknown_keys_and_details_keys(spark, tables, name):
    unknown, details = {}, defaultdict(lambda: [0, 0, 0])
    for r, status, rec in _objects(spark, tables[name]):
        if status != "object":
            continue
        for k in rec:
            if k not in DECLARED_KEYS:
                n, first, src = unknown.get(k, (0, None, None))
                unknown[k] = (n + 1, first if first is not None else r["seq"], src if src is not None else r["source_file"])
        d = rec.get("details")
        if isinstance(d, str):
            st, inner = M.load(d)
            d = inner if st == "object" else None
        if isinstance(d, dict):
            for k, v in d.items():
                details[k][0] += 1
                details[k][1] += v is None
                details[k][2] += isinstance(v, (dict, list))
    got = {r["key"]: (r["n_records"], r["first_seq"], r["first_source_file"]) for r in feed.unknown_key_report(spark, tables[name]).collect()}
    assert got == unknown
    got_d = {r["detail_key"]: [r["n_records"], r["n_null"], r["n_nested"]] for r in feed.details_key_profile(spark, tables[name]).collect()}
    assert got_d == dict(details)


@pytest.mark.parametrize("name", FOLDERS)
def test_valid_row_profiles(spark, tables, name):
    valid = C.valid(spark, tables[name]).collect()
    nulls = {r["column_name"]: r for r in feed.null_rate_profile(spark, tables[name]).collect()}
    for c in DATA_COLUMNS:
        assert nulls[c]["n_rows"] == len(valid)
        assert nulls[c]["n_null"] == sum(r[c] is None for r in valid)
        if c in LIST_FIELDS:
            empty = sum(r[c] is not None and len(r[c]) == 0 for r in valid)
        elif c in ("average_rating", "rating_number"):
            empty = 0
        else:
            empty = sum(r[c] is not None and r[c].strip() == "" for r in valid)
        assert nulls[c]["n_empty"] == empty, c
    skew = {(r["main_cat"], r["store"]): r["n_rows"] for r in feed.category_store_skew(spark, tables[name]).collect()}
    assert skew == Counter((r["main_cat"], r["store"]) for r in valid)
    described = {r["parent_asin"] for r in valid if r["parent_asin"] is not None}
    refs = Counter(x for r in valid for x in set(r["bought_together"]) if x is not None)
    dangling = {r["ref_id"]: r["n_referencing"] for r in feed.dangling_bought_together(spark, tables[name]).collect()}
    assert dangling == {k: v for k, v in refs.items() if k not in described}
    redelivery = {r["parent_asin"]: (r["n_records"], r["n_distinct_titles"], r["first_seq"], r["last_seq"])
                  for r in feed.product_redelivery_counts(spark, tables[name]).collect()}
    groups = defaultdict(list)
    for r in valid:
        groups[r["parent_asin"]].append(r)
    assert redelivery == {k: (len(v), len({x["title"] for x in v if x["title"] is not None}), min(x["seq"] for x in v), max(x["seq"] for x in v)) for k, v in groups.items()}


def _components(valid):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in valid:
        a = r["parent_asin"]
        if a is not None:
            find(a)
        for b in r["bought_together"]:
            if b is None:
                continue
            find(b)
            if a is not None:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: min(ns) for ns in groups.values() for n in ns}


@pytest.mark.parametrize("name", FOLDERS)
def test_bought_together_components(spark, tables, name):
    valid = C.valid(spark, tables[name]).collect()
    got = {r["node_id"]: r["component_id"] for r in feed.bought_together_components(spark, tables[name]).collect()}
    assert got == _components(valid)


@pytest.mark.parametrize("name", FOLDERS)
def test_reject_reports(spark, tables, name):
    rejected = C.normalized(spark, tables[name], keep=("seq", "source_file", "line_no", "raw")).where("reject_reason is not null").collect()
    summary = {(r["source_file"], r["reject_reason"]): (r["n_records"], r["first_line_no"]) for r in feed.reject_reason_summary(spark, tables[name]).collect()}
    want = defaultdict(list)
    for r in rejected:
        want[(r["source_file"], r["reject_reason"])].append(r["line_no"])
    assert summary == {k: (len(v), min(v)) for k, v in want.items()}
    examples = sorted((r["config"], r["reject_reason"], r["seq"]) for r in feed.reject_examples(spark, tables[name]).collect())
    per = defaultdict(list)
    for r in rejected:
        per[(r["source_file"].split("/")[0], r["reject_reason"])].append(r["seq"])
    assert examples == sorted((c, reason, s) for (c, reason), seqs in per.items() for s in sorted(seqs)[:3])
