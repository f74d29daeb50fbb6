"""Documents with equal text, found with counting quotient filters.

A text's 64-bit fingerprint splits into a quotient, its leading bits, and a
remainder, the others. Every partition builds its own filter: for each quotient
the sorted remainders with their counts. Filters merge without loss: the runs of
one quotient are merged by remainder and equal remainders add up. The merged
filter tells exactly which fingerprints occur more than once.

Only documents with such a fingerprint go on to verification, where their texts
are compared byte for byte, so that texts that merely share a fingerprint stay
apart. Copies are combined in every task before they move, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catload.llm.hot_keys import join_groups
from catload.session import stored
from catload.sources.tables import read_table

#: Fingerprints in one partition's filter; a partition with more builds several.
FILTER_ROWS = 1 << 20
#: Fingerprints for each quotient of the merged filter, about.
RUN_ROWS = 1 << 20

FILTER_SCHEMA = "quotient int, remainders array<long>, counts array<long>"
REPEATED_SCHEMA = "fingerprint long, n_found long"


def one_blank(text: Column) -> Column:
    """The text with each run of white space as one blank; NULL is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def partition_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """Counting quotient filters of the one column of ``fingerprints``: a row for each filter and quotient."""
    names = [f.split()[0] for f in FILTER_SCHEMA.split(", ")]
    shift = 64 - quotient_bits

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[pa.RecordBatch]:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            quotients, starts = np.unique(values >> np.uint64(shift), return_index=True)
            remainders = (values & np.uint64((1 << shift) - 1)).astype(np.int64)
            ends = pa.array([*starts.tolist(), len(values)], pa.int32())
            runs = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int64())) for x in (remainders, counts)]
            whole = pa.RecordBatch.from_arrays([pa.array(quotients.astype(np.int32)), *runs], names)
            yield from (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000))

        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            n += batch.num_rows
            if n >= FILTER_ROWS:
                yield from rows()
                held, n = [], 0
        if n:
            yield from rows()

    return fingerprints.mapInArrow(filters, FILTER_SCHEMA)


def repeated_fingerprints(fingerprints: DataFrame, n_rows: int) -> DataFrame:
    """Merge the partitions' filters; fingerprints that occur more than once, with their counts."""
    bits = min(30, max(1, math.ceil(math.log2(max(1, n_rows) / RUN_ROWS))))
    shift = 64 - bits

    def merged(runs: pa.Table) -> pa.Table:
        remainders, counts = (np.concatenate([c.flatten().to_numpy() for c in runs[name].chunks]) for name in ("remainders", "counts"))
        order = np.argsort(remainders, kind="stable")  # merges runs that are sorted already
        remainders, counts = remainders[order], counts[order]
        first = np.flatnonzero(np.diff(remainders, prepend=-1))
        total = np.add.reduceat(counts, first)
        again = total > 1
        quotient = np.uint64(runs["quotient"][0].as_py() << shift)
        found = (remainders[first][again].astype(np.uint64) | quotient).view(np.int64)
        return pa.table({"fingerprint": found, "n_found": total[again]})

    return partition_filters(fingerprints, bits).groupBy("quotient").applyInArrow(merged, REPEATED_SCHEMA)


def find_copies(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, keep_id,
    group_size, kept, text_sha256.

    Texts are equal when they are after each run of white space is made one
    blank; a NULL text is an empty one. Of equal texts the row with the smallest
    doc_id is kept; a NULL doc_id only if all are NULL, and of rows that repeat
    that doc_id a single one. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), one_blank(F.col("text")).alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    keys = stored(texts.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256")), "text-fingerprints")
    n_rows = keys.count()
    repeated = stored(repeated_fingerprints(keys.select("fingerprint"), n_rows), "repeated-fingerprints")
    suspects = join_groups(texts, repeated, ["fingerprint"], n_rows, "n_found").where("n_found > 1")
    same_bytes = suspects.groupBy("fingerprint", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(
        same_bytes.where("group_size > 1").select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "equal-texts")
    members = join_groups(keys, groups, ["fingerprint", "text_sha256"], n_rows, "group_size")
    # Rows with the same doc_id and text are alike, so the first of them stands for the one that stays.
    alike = members.groupBy("doc_id", "text_sha256", "keep_id", "group_size").agg(F.count(F.lit(1)).alias("n"))
    each = alike.withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    alone = F.col("group_size").isNull()
    return each.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1))).alias("kept"), "text_sha256",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rows of ``documents`` repeat another one's text, and which row of each group stays."""
    return find_copies(read_table(spark, tables_dir, "documents"))


# Reference SQL (DuckDB dialect) for document_copies.
DOCUMENT_COPIES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
