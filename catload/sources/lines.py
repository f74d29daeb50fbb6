"""The raw feed: one row per source line, numbered in source order.

``read_lines`` reads lines already staged as a table; ``read_jsonl`` reads
JSON Lines files directly and derives the same columns. ``with_seq`` adds
``seq``, the dense zero-based rank of ``line_id``, without moving every row to
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catload.operators.prefix import BLOCK_SIZE, running_sums
from catload.schema import LINES_SCHEMA
from catload.session import stored
from catload.sinks.tables import ROWS_PER_FILE, range_count
from catload.sources.tables import read_table

# Blocks of ids that are counted to number lines whose ids have gaps.
MAX_BLOCKS = 1_000_000
# Ids in a word: a long with a bit for each.
WORD_IDS = 64
# Most words that are broadcast; above it lines are joined with them by key.
MAX_BROADCAST_WORDS = 2_000_000
# Largest split table that is broadcast; above it offsets are joined by key.
MAX_BROADCAST_SPLITS = 500_000
# Splits of up to so many rows are parsed where they are, even if others hold less.
SMALL_SPLIT = 10_000


def read_lines(spark: SparkSession, tables_dir: str, name: str = "meta_lines") -> DataFrame:
    """Staged raw lines with their declared schema (no inference)."""
    return read_table(spark, tables_dir, name, LINES_SCHEMA)


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files as raw lines: line_id, source_file, line_no, fetched_at, raw.

    Each file split is read in order by one task, so a row's place within its
    split comes from ``monotonically_increasing_id``. One small row per split
    (its file, start offset and row count) is enough to turn that into a line
    number within the file and a position across all files; the split table
    is joined back, broadcast when its size bound allows. ``fetched_at`` is the
    file's modification time.
    """
    text = (
        spark.read.text(path)
        .select(
            F.col("value").alias("raw"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    splits = text.groupBy("_part", "_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos")
    )
    in_file = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    overall = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_part", "_file", "_start", "_first_pos",
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_file_off"),
        F.coalesce(F.sum("_n").over(overall), F.lit(0)).alias("_all_off"),
    )
    within = F.col("_pos") - F.col("_first_pos")
    # Splits never outnumber read partitions plus files.
    bound = text.rdd.getNumPartitions() + len(text.inputFiles())
    small = F.broadcast(offsets) if bound <= MAX_BROADCAST_SPLITS else offsets
    return (
        text.join(small, ["_part", "_file", "_start"])
        .select(
            (F.col("_all_off") + within).cast("bigint").alias("line_id"),
            F.col("_file").alias("source_file"),
            (F.col("_file_off") + within + 1).cast("bigint").alias("line_no"),
            "fetched_at",
            "raw",
        )
    )


def id_stats(df: DataFrame, order_col: str = "line_id") -> tuple[int, int | None, int | None]:
    """(rows, least id, greatest id) from one aggregate over the id column."""
    row = df.agg(F.count(F.col(order_col)).alias("n"), F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    return row["n"], row["lo"], row["hi"]


def ranked(df: DataFrame, key: str, n: int, span: int, name: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``, the number of rows with a smaller ``key`` and, when
    ``within`` names columns, the same values in them.

    ``key`` is a non-negative integer up to ``span``, and ``n`` the number of
    rows. Only the keys are gathered, as words with a bit for each key that
    exists; a row's rank is the bits of all words before its own plus the
    lower ones in it. So the wide text of the lines stays where it is, unless the
    words are too many to broadcast.
    """
    blocks = lambda top: max(BLOCK_SIZE, top // MAX_BLOCKS)
    shifted = lambda bits: F.call_function("shiftleft", F.lit(bits).cast("bigint"), (F.col(key) % WORD_IDS).cast("int"))
    keyed = df.withColumn("_word", F.floor(F.col(key) / F.lit(WORD_IDS)).cast("bigint"))
    words = keyed.groupBy(*within, "_word").agg(F.bit_or(shifted(1)).alias("_ids"))
    top = span // WORD_IDS
    words = stored(running_sums(words, "_word", {"_before": F.bit_count("_ids")}, top, blocks(top), False, within), "line-places")
    n_words, n_ids = words.agg(F.count(F.lit(1)), F.sum(F.bit_count("_ids"))).first()
    if n_ids != n:  # rows that repeat a key need places of their own
        return running_sums(df, key, {name: F.lit(1)}, span, blocks(span), False, within)
    lower = F.bitwise_not(shifted(-1))
    joined = keyed.join(F.broadcast(words) if n_words <= MAX_BROADCAST_WORDS else words, [*within, "_word"])
    return joined.withColumn(name, F.col("_before") + F.bit_count(F.col("_ids").bitwiseAND(lower))).drop("_word", "_ids", "_before")


def with_seq(df: DataFrame, order_col: str = "line_id", seq_col: str = "seq",
             stats: tuple[int, int | None, int | None] | None = None) -> DataFrame:
    """Add ``seq``, the 0-based rank of the unique column ``order_col``.

    When the ids are dense (the usual case for source positions) the rank is
    ``id - min(id)``, a narrow projection; otherwise the ids are counted
    (``ranked``). ``stats`` may pass the result of ``id_stats`` when the caller
    has it.
    """
    n, lo, hi = stats or id_stats(df, order_col)
    if n == 0:
        return df.withColumn(seq_col, F.lit(None).cast("bigint"))
    if hi - lo + 1 == n:
        return df.withColumn(seq_col, (F.col(order_col) - F.lit(lo)).cast("bigint"))
    return ranked(df.withColumn("_key", F.col(order_col) - F.lit(lo)), "_key", n, hi - lo, seq_col).drop("_key")


def first_lines(numbered: DataFrame, n: int, stats: tuple[int, int | None, int | None], order_col: str = "line_id") -> DataFrame:
    """The first ``n`` of lines numbered by ``with_seq``. The scan itself skips
    what lies beyond them; where ids have gaps, the last id is looked up first."""
    rows, lo, hi = stats
    first = numbered.where(F.col("seq") < F.lit(n))
    if not rows:
        return first
    end = lo + n if hi - lo + 1 == rows else first.agg(F.max(order_col) + 1).first()[0]
    return first.where(F.col(order_col) < F.lit(end))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input's splits leave that to few of them.

    A feed stored as a few large row groups is read by a few tasks, which would
    leave the JSON parsing to them, however many splits its files are cut into: a
    row group is never divided. So the rows of each split are counted first, which
    reads no text. Inputs whose splits hold like shares are left as they are, so
    this adds no shuffle there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.select(F.spark_partition_id().alias("split")).groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    total, largest = splits.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    most = min(2 * ROWS_PER_FILE, max(SMALL_SPLIT, 2 * total // cores))
    if df.rdd.getNumPartitions() < cores or largest > most:
        return df.repartition(max(cores, range_count(total)))
    return df
