"""Plan shape: column pruning, filter pushdown, and no Python in the hot path."""

from catload.jobs import runlog
from catload.jobs import common as C
from catload.schema import TARGET_COLUMNS
from catload.sinks import tables as sinks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_reports_read_only_needed_columns(spark, tables):
    plan = _plan(runlog.daily_load_volume(spark, tables["sf0.01"]))
    assert "error" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,ok)]" in plan


def test_no_python_evaluation_in_loads(spark, tables):
    valid = C.valid(spark, tables["sf0.01"]).select(*TARGET_COLUMNS)
    for df in (valid, sinks.clustered(valid)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_running_totals_window_is_on_block_table_only(spark, tables):
    from catload.jobs import batches

    plan = _plan(batches.running_totals(spark, tables["sf0.01"], batch_size=10))
    assert plan.count("SinglePartition") <= 1
    assert "hashpartitioning(_blk" in plan


def test_clustered_write_is_one_range_shuffle_and_a_sort(spark, tables):
    valid = C.valid(spark, tables["sf0.01"]).select(*TARGET_COLUMNS)
    plan = _plan(sinks.clustered(valid, expected_rows=5_000_000))
    assert plan.count("rangepartitioning(") == 1
    assert "Sort [ingestion_date" in plan
