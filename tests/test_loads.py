"""Loads with refused batches, replays, unknown keys and several configs."""
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from catload.jobs import common as C
from catload.plans import configs as G
from catload.plans.configs import config_target, load_configs
from catload.schema import TARGET_COLUMNS
from catload.session import stored
from catload.sources.lines import first_lines, id_stats, read_lines, with_seq
from tests.helpers import BAD, GOOD, lines_frame, multiset

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2024, 1, 2, tzinfo=timezone.utc)


def valid_in_batches(spark, folder, size, keep):
    rows = C.valid(spark, folder).withColumn("batch_id", F.floor(F.col("seq") / size) + 1)
    return multiset(rows.where(keep(F.col("batch_id"))), list(TARGET_COLUMNS))


def test_one_config_fails_alone(spark, scratch_dir):
    from pathlib import Path

    lines = lines_frame(spark, [GOOD, GOOD, BAD, GOOD]).withColumn("source_file", F.when(F.col("line_id") < 2, "a/x").otherwise("b"))
    blocked = Path(config_target(scratch_dir, "a").removeprefix("file:"))
    blocked.parent.mkdir(parents=True)
    blocked.write_text("a file where the target's folder should be")
    got = {r["source_config"]: (r["total_batches"], r["failed_batches"], r["rows_written"]) for r in load_configs(spark, lines, scratch_dir, T0).collect()}
    assert got == {"a": (0, 1, 0), "b": (1, 0, 1)}


def test_no_task_stores_a_whole_large_config(spark, scratch_dir, monkeypatch):
    kept = {}
    monkeypatch.setattr(G, "LINES_TOGETHER", 50)
    monkeypatch.setattr(G, "stored", lambda df, label: kept.setdefault(label, stored(df, label)))
    lines = lines_frame(spark, [GOOD] * 1000).withColumn("source_file", F.lit("one/file"))
    assert load_configs(spark, lines, scratch_dir, T0).first()["rows_written"] == 1000
    sizes = [r["count"] for r in kept["converted-configs"].groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 250


def test_dense_ids_are_skipped_in_the_scan(spark, tables):
    lines = read_lines(spark, tables["sf0.001"])
    stats = id_stats(lines)
    plan = first_lines(with_seq(lines, stats=stats), 10, stats)._jdf.queryExecution().executedPlan().toString()
    assert f"LessThan(line_id,{stats[1] + 10})" in plan
