"""Streamed batches against those of a one-off load."""

import pytest

from catload.jobs import common as C
from catload.streaming import exact_batches as E
from tests.helpers import GOOD, lines_frame

SIZE = 70


def ledger_rows(df):
    return sorted((r["batch_id"], r["n_raw"], r["n_valid"], r["status"]) for r in df.collect())


@pytest.fixture(scope="module")
def batched(spark, tables):
    return C.batched(spark, tables["odd"], SIZE).cache()


def test_late_lines_stop_the_load(spark, scratch_dir):
    load = E.BatchLoad(spark, E.BatchPaths.under(scratch_dir), 2)
    lines = lines_frame(spark, [GOOD] * 4)
    load.take(lines.where("line_id >= 2"), 0)
    with pytest.raises(ValueError, match="source order"):
        load.take(lines.where("line_id < 2"), 1)
