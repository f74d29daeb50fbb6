"""Parsing and conversion of raw lines, checked against the plain-Python model."""

from datetime import datetime, timezone

import pytest

from catload import session
from catload.operators import records as R
from catload.schema import LINES_SCHEMA
from catload.sources.lines import first_lines, id_stats, read_lines, with_seq
from tests import reference_model as M

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Made up for the test: hand-written dirty lines covering each rule.
ODD_LINES = [
    '{"title": "plain", "average_rating": 4.2, "rating_number": 150}',
    None,
    "",
    "   ",
    "null",
    "[1, 2]",
    '"just text"',
    "42",
    "true",
    "{}",
    '{"legacy_code": "x", "rank": 5}',
    '{"title": "a", "title": "b"}',
    '{"details": {"k": 1, "k": 2}}',
    '{"average_rating": NaN}',
    "NaN",
    '{"title": "cut',
    '{"title": "x"} trailing',
    '{"title": "x"}{"title": "y"}',
    '{"title": "x"}]',
    '  {"title": "spaced"}  ',
    '{"average_rating": "4.5", "rating_number": "150"}',
    '{"average_rating": " 4.0 ", "rating_number": " 7 "}',
    '{"average_rating": "n/a"}',
    '{"average_rating": ""}',
    '{"average_rating": "1,204"}',
    '{"average_rating": [], "rating_number": {}}',
    '{"average_rating": [4.5]}',
    '{"average_rating": true, "rating_number": false}',
    '{"rating_number": 150.9}',
    '{"rating_number": -150.5}',
    '{"rating_number": "150.0"}',
    '{"rating_number": 12345678901234567890}',
    '{"rating_number": "99999999999999999999"}',
    '{"rating_number": 1.5, "average_rating": -2}',
    '{"price": true, "store": 30.0, "author": {"name": "Ann", "n": [1, 2.5]}}',
    '{"details": {}, "subtitle": [], "author": "{}"}',
    '{"price": 29.90, "store": 10000000.0, "subtitle": 0.0001, "title": "29.90, -1.50 and \\"7.0\\": 8.10", "author": 1e5}',
    '{"details": {"w": [1.50, -2.0, {"k": 10000000.0}], "t": "a: 1.50, b"}, "features": [1.50, "1.50", [2.0]]}',
    '{"rating_number": 150.9999999999, "average_rating": 4.50}',
    '{"rating_number": -9223372036854775808}',
    '{"rating_number": 9223372036854775808.5}',
    '{"details": {"b": 1, "a": {"z": null, "y": [true]}}}',
    '{"details": "{\\"Brand\\": \\"X\\"}"}',
    '{"features": "not a list", "images": {"large": ["a.jpg"]}, "videos": null}',
    '{"features": ["a", null, 3, 2.5, true, {"k": "v"}, ["n"]], "categories": []}',
    '{"title": "  Caf\\u00e9 \\u200b\\t ", "main_cat": "\\u30ab\\u30c6"}',
    '{"metadata": {"x": [1]}, "variant_of": [], "ingestion_timestamp": "2020-01-01"}',
    '{"bought_together": ["B000000001", "B000000002"], "parent_asin": "B000000003"}',
]


def odd_lines(spark):
    rows = [(i, f"odd/chunk-{i // 10}.jsonl", i % 10 + 1, None, raw) for i, raw in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _sources(spark, tables):
    return {
        "made_up": odd_lines(spark),
        "odd": read_lines(spark, tables["odd"]),
        "sf0.01": read_lines(spark, tables["sf0.01"]),
    }


@pytest.mark.parametrize("source", ["made_up", "odd", "sf0.01"])
def test_normalize_matches_model(spark, tables, source):
    lines = with_seq(_sources(spark, tables)[source])
    got = {r["seq"]: r.asDict() for r in R.normalize(R.parse_lines(lines), T0).collect()}
    raws = {r["seq"]: r["raw"] for r in lines.select("seq", "raw").collect()}
    assert set(got) == set(raws)
    for seq, raw in raws.items():
        reason, row = M.normalize(raw)
        out = got[seq]
        assert out["reject_reason"] == reason, (raw, out["reject_reason"])
        if row is None:
            assert all(out[c] is None for c in M.DECLARED), raw
            continue
        for c in M.DECLARED:
            assert out[c] == row[c], (raw, c, out[c], row[c])
        assert out["ingestion_timestamp"] == T0.replace(tzinfo=None)
        assert str(out["ingestion_date"]) == "2024-01-01"


@pytest.mark.parametrize("source", ["made_up", "odd"])
def test_scan_status_and_seq(spark, tables, source):
    lines = with_seq(_sources(spark, tables)[source])
    scanned = R.scan_lines(lines).collect()
    ids = sorted(r["line_id"] for r in scanned)
    for r in scanned:
        assert r["seq"] == ids.index(r["line_id"])
        assert r["parse_status"] == M.load(r["raw"])[0], r["raw"]


def test_seq_for_sparse_ids(spark):
    # Made up for the test: ids with gaps and out of file order.
    ids = [50, 3, 1000, 7, 8, 999999, 12]
    rows = [(i, "f", 1, None, "{}") for i in ids]
    df = with_seq(spark.createDataFrame(rows, LINES_SCHEMA).repartition(3))
    got = {r["line_id"]: r["seq"] for r in df.collect()}
    assert got == {i: k for k, i in enumerate(sorted(ids))}


def test_lines_with_gapped_ids_are_not_moved(spark, tables):
    # Made up for the test: every third id is missing.
    path = f"{session.run_dir(spark, 'gapped')}/lines"
    read_lines(spark, tables["sf0.001"]).where("line_id % 3 > 0").write.parquet(path)
    lines = spark.read.schema(LINES_SCHEMA).parquet(path)
    stats = id_stats(lines)
    first = first_lines(with_seq(lines, stats=stats), 10, stats)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "LessThan(line_id,15)" in plan
    assert sorted(r["line_id"] for r in first.collect()) == [i for i in range(20) if i % 3][:10]


def test_seq_over_many_blocks(spark):
    """Gapped ids, more than one counted block, and a far outlier."""
    ids = spark.range(2_000_000).selectExpr("id * 3 + id % 2 AS line_id").union(spark.sql("SELECT 10000000000000L AS line_id"))
    ranked = with_seq(ids.repartition(7, "line_id"))
    wrong = ranked.where("seq <> CASE WHEN line_id = 10000000000000L THEN 2000000 ELSE line_id DIV 3 END OR seq IS NULL")
    assert ranked.count() == 2_000_001 and wrong.isEmpty()


def test_field_rules_match_model(spark):
    lines = with_seq(odd_lines(spark))
    parsed = R.parse_lines(lines)
    raws = {r["seq"]: r["raw"] for r in lines.collect()}
    objects = {s: M.load(raw)[1] for s, raw in raws.items() if M.load(raw)[0] == "object"}
    lists = {r["seq"]: r for r in R.array_or_empty(parsed).collect()}
    doubles = {r["seq"]: r for r in R.coerce_double(parsed).collect()}
    bigints = {r["seq"]: r for r in R.coerce_bigint(parsed).collect()}
    texts = {r["seq"]: r for r in R.coerce_string(parsed).collect()}
    assert set(lists) == set(doubles) == set(bigints) == set(texts) == set(objects)
    for s, rec in objects.items():
        for k in M.LISTS:
            assert lists[s][k] == M.as_list(rec, k)
        for k in M.TEXTS:
            assert texts[s][k] == M.as_text(rec, k)
        assert (doubles[s]["average_rating"], doubles[s]["ok"]) == M.as_double(rec)
        assert (bigints[s]["rating_number"], bigints[s]["ok"]) == M.as_bigint(rec)


def test_nested_to_json_matches_model(spark, tables):
    for lines in (odd_lines(spark), read_lines(spark, tables["odd"])):
        lines = with_seq(lines)
        got = {(r["seq"], r["field"]): r["json_text"] for r in R.nested_to_json(R.parse_lines(lines)).collect()}
        want = {}
        for r in lines.collect():
            status, rec = M.load(r["raw"])
            if status != "object":
                continue
            for k, v in rec.items():
                if k not in M.LISTS and isinstance(v, (dict, list)):
                    want[(r["seq"], k)] = M.compact(v) if v else None
        assert got == want


def test_valid_and_rejected_partition_the_input(spark, tables):
    lines = with_seq(read_lines(spark, tables["odd"]))
    normalized = R.normalize(R.parse_lines(lines), T0)
    valid = {r["seq"] for r in R.valid_rows(normalized).select("seq").collect()}
    rejected = {r["seq"] for r in R.rejected_rows(normalized).select("seq").collect()}
    assert not valid & rejected
    assert valid | rejected == {r["seq"] for r in lines.select("seq").collect()}


def test_plan_has_no_python_and_no_shuffle(spark, tables):
    lines = with_seq(read_lines(spark, tables["sf0.01"]))
    plan = R.valid_rows(R.normalize(R.parse_lines(lines), T0))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan
    pruned = R.normalize(R.parse_lines(lines), T0).select("seq", "title", "reject_reason")
    assert "struct<line_id:bigint,raw:string>" in pruned._jdf.queryExecution().executedPlan().toString()


def test_stamps_use_one_instant_and_its_utc_date(spark):
    late = datetime(2024, 3, 9, 23, 30, tzinfo=timezone.utc)
    lines = with_seq(odd_lines(spark))
    rows = R.valid_rows(R.normalize(R.parse_lines(lines), late)).select("ingestion_timestamp", "ingestion_date").distinct().collect()
    assert len(rows) == 1
    assert str(rows[0]["ingestion_date"]) == "2024-03-09"


def test_rules_without_partial_json_results(spark):
    key = "spark.sql.json.enablePartialResults"
    spark.conf.set(key, "false")
    try:
        lines = with_seq(odd_lines(spark))
        got = {r["seq"]: r.asDict() for r in R.normalize(R.parse_lines(lines), T0).collect()}
    finally:
        spark.conf.set(key, "true")
    for r in lines.collect():
        reason, row = M.normalize(r["raw"])
        assert got[r["seq"]]["reject_reason"] == reason
        if row:
            assert all(got[r["seq"]][c] == row[c] for c in M.DECLARED)
