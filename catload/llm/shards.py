"""Deal documents into shards of limited size by extendible hashing.

Documents are placed by the leading bits of their doc_id's hash. All start in
one bucket. A bucket over the byte limit splits on its next bit, and only such
buckets do, so the directory is deep where much data lies and shallow
elsewhere. Bits are decided in rounds of ``ROUND_BITS``: one grouped sum of the
still open documents gives the sizes of all buckets that the round can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catload.session import run_dir, stored
from catload.sources.tables import read_table

SHARD_BYTES = 64 << 20
ROUND_BITS = 8
HASH_BITS = 64
#: Shards whose directory may be sent to every task; beyond it rows are joined to it by a shuffle.
MAX_SENT_SHARDS = 1_000_000
TASKS_PER_SHARD = 4


def _prefix(bits: Column, shift: int) -> Column:
    return F.shiftrightunsigned(bits, shift) if shift < HASH_BITS else F.lit(0).cast("long")


def _bucket_sizes(rows: DataFrame, start: int, stop: int, max_bytes: int) -> DataFrame:
    """For each ``stop``-bit prefix in ``rows`` the least depth from ``start``
    on at which its bucket fits, with the bucket's size."""
    cells = rows.groupBy(_prefix(F.col("hash"), HASH_BITS - stop).alias("cell")).agg(F.sum("n_bytes").alias("n"))
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("depth"))
    bucket = F.expr(f"shiftrightunsigned(cell, {stop} - depth)") if stop < HASH_BITS else F.expr("if(depth = 0, 0L, shiftrightunsigned(cell, 64 - depth))")
    levels = levels.withColumn("bucket", bucket)
    sizes = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("shard_bytes")).where((F.col("shard_bytes") <= max_bytes) | (F.col("depth") == HASH_BITS))
    return levels.join(sizes, ["depth", "bucket"]).groupBy("cell").agg(F.min(F.struct("depth", "shard_bytes")).alias("leaf"))


def shard_documents(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """doc_id, n_bytes (of the text; NULL has none), shard (its hash bits),
    shard_bytes and fits for every row of ``docs`` (doc_id, text; other columns
    are ignored). Rows with one doc_id, or with none, stay together; a shard
    that is over the limit (``fits`` is false) holds only one such doc_id."""
    open_rows = stored(
        docs.select("doc_id", F.xxhash64("doc_id").alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")), "document-sizes"
    )
    placed = None
    for start in range(0, HASH_BITS, ROUND_BITS):
        stop = start + ROUND_BITS
        leaves = _bucket_sizes(open_rows, start, stop, max_bytes)
        known = open_rows.withColumn("cell", _prefix(F.col("hash"), HASH_BITS - stop)).join(leaves, "cell", "left")
        known = stored(known.select("doc_id", "hash", "n_bytes", "leaf"), "placed-documents")
        done = known.where("leaf IS NOT NULL")
        placed = done if placed is None else placed.unionByName(done)
        open_rows = known.where("leaf IS NULL").select("doc_id", "hash", "n_bytes")
        if open_rows.isEmpty():
            break
    bits = F.lpad(F.bin("hash"), HASH_BITS, "0")
    return placed.select(
        "doc_id", "n_bytes", F.substring(bits, F.lit(1), F.col("leaf.depth")).alias("shard"),
        F.col("leaf.shard_bytes").alias("shard_bytes"), (F.col("leaf.shard_bytes") <= max_bytes).alias("fits"),
    )


def write_shards(docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write the rows of ``docs`` under ``folder``: a sub-folder with one file
    for each shard, in which documents lie in the order of their hashes. The
    sub-folders are the column ``shard_bits``; it takes the place of one in ``docs``."""
    shards = stored(shard_documents(docs, max_bytes).select(F.concat(F.lit("b"), "shard").alias("shard_bits")).distinct(), "shard-directory")
    n_shards, least = shards.agg(F.count("*"), F.min(F.length("shard_bits"))).first()
    # Hashes are even, so few shards share the bits that the shallowest one has.
    shards = shards.withColumn("start", F.substring("shard_bits", 1, least or 1))
    if n_shards <= MAX_SENT_SHARDS:
        shards = F.broadcast(shards)
    bits = F.concat(F.lit("b"), F.lpad(F.bin(F.xxhash64("doc_id")), HASH_BITS, "0"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), bits.alias("bits"))
    rows = rows.join(shards, (F.substring("bits", 1, least or 1) == F.col("start")) & F.col("bits").startswith(F.col("shard_bits")))
    # With more tasks than shards few of them write several.
    rows = rows.repartition(TASKS_PER_SHARD * max(n_shards, 1), "shard_bits").sortWithinPartitions("shard_bits", "bits")
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "shard_bits"]
    rows.select(*own, "shard_bits").write.partitionBy("shard_bits").parquet(folder)


def read_shards(spark: SparkSession, folder: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """What ``shard_documents`` tells of each document, measured on the files
    that ``write_shards`` left in ``folder``."""
    files = spark.read.schema("doc_id long, text string, shard_bits string").parquet(folder)
    rows = files.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.expr("substring(shard_bits, 2)").alias("shard"))
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return rows.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", (F.col("shard_bytes") <= max_bytes).alias("fits"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` as shards; the shard of every row, as read back."""
    folder = run_dir(spark, "shards")
    write_shards(read_table(spark, tables_dir, "documents"), folder)
    return read_shards(spark, folder)
