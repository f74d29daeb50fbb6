"""Near-duplicate documents by SimHash, searched with Golay codeword keys.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it. Documents whose fingerprints differ in at most four
bits are linked, and linked documents form a component.

Finding all links without comparing all pairs: the fingerprint is cut into
three segments, and each segment is decoded with the binary Golay code, whose
codewords lie so that every 23-bit word has exactly one within three flips. A
segment's *nearby codewords* are those that the segment, or the segment with
one bit flipped, decodes to. Two segments at most two flips apart share one of
them, because the word half-way decodes to the same codeword for both. Four
flips over three segments leave two cases (pigeonhole):

* one segment is untouched and one of the others has at most two flips:
  key = the untouched segment and a nearby codeword of the other;
* every segment is hit, so two have one flip each and the third at most two:
  key = an untouched half of each of the two and a nearby codeword of the third.

Every fingerprint gives all these keys (about 95); fingerprints that share a
key are compared bit by bit. Inside a group that shares a key, everyone is
first compared with the group's least fingerprint and with the next one up,
which joins a dense group of near copies without listing its pairs. Only
members that are still in different components are then compared in full.

Texts that are NULL or hold no word have fingerprint zero and link like any
other. Copies are compared once, through their common fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catload.operators.graph import components
from catload.session import stored
from catload.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingle hashes turned into bits at a time, which bounds the memory of a very long text.
HASHES_AT_ONCE = 1 << 15
#: (lowest bit, width) of the three segments, and the halves of each.
SEGMENTS = ((42, 22), (21, 21), (0, 21))
#: The Golay code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: words are runs between ASCII white space,
    A-Z in lower case; a text of fewer words than a shingle is one shingle."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the flips that each remainder stands for."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    upper = np.array([remainder(x << 11) for x in range(1 << 12)], np.int64)
    flips = np.zeros(1 << 11, np.int64)
    for n in (1, 2, 3):
        for bits in combinations(range(23), n):
            word = sum(1 << b for b in bits)
            flips[remainder(word)] = word
    return upper, flips


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the only codeword within three flips of each 23-bit word."""
    upper, flips = _golay_tables()
    return (words ^ flips[(words & 0x7FF) ^ upper[words >> 11]]) >> 11


def nearby_codewords(segment: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each segment value the codewords that it or a one-flip neighbour
    decodes to, sorted, and a mask that keeps each of them once."""
    flips = np.array([0, *(1 << b for b in range(width))], np.int64)
    found = np.sort(codeword_index(segment[:, None] ^ flips[None, :]), axis=1)
    return found, np.concatenate((np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]), axis=1)


def golay_keys(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, keys) for each way of pairing exact bits with a codeword."""
    parts = [(fingerprints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
    halves = [(part & 0x7FF, part >> 11) for part in parts]
    kind = 0
    for k, (_, width) in enumerate(SEGMENTS):
        codes, kept = nearby_codewords(parts[k], width)
        rows, columns = np.nonzero(kept)
        code = codes[rows, columns]
        i, j = (x for x in range(3) if x != k)
        exact = [parts[i], parts[j], *(a << 11 | b for a in halves[i] for b in halves[j])]
        for bits in exact:
            yield rows, (kind << 34) | (bits[rows] << 12) | code
            kind += 1


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        for rows, keys in golay_keys(values):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "fp"])


def _close(a: str, b: str, max_distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance


def fingerprint_components(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """fp and root (the least fingerprint of its component) for each distinct
    ``fp`` that has a link. ``max_distance`` may be at most 4, which is what
    the keys guarantee to find."""
    if not 0 <= max_distance <= 4:
        raise ValueError("the Golay keys find fingerprints that differ in at most 4 bits")
    group = Window.partitionBy("key")
    # Each fingerprint grows into about 95 keys, so they are spread over all tasks first.
    n_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = stored(
        fingerprints.select("fp").distinct().repartition(n_tasks).mapInArrow(_key_rows, "key long, fp long")
        .withColumn("least", F.min("fp").over(group.orderBy("fp")))
        .withColumn("below", F.lag("fp").over(group.orderBy("fp")))
        .withColumn("above", F.lead("fp").over(group.orderBy("fp")))
        .where(F.col("below").isNotNull() | F.col("above").isNotNull()),
        "shared-keys",
    )
    first = components(
        shared.select("fp", F.explode(F.array("least", "below")).alias("other"))
        .where(F.col("other").isNotNull() & (F.col("other") != F.col("fp")) & _close("fp", "other", max_distance))
        .select(F.col("fp").alias("src"), F.col("other").alias("dst"))
        .distinct()
    )
    first = stored(first, "first-components")
    members = shared.select("key", "fp").join(
        first.select(F.col("node_id").alias("fp"), "component_id"), "fp", "left"
    ).select("key", "fp", F.coalesce("component_id", "fp").alias("root"))
    # In a group of several components, the members outside its commonest one meet all members.
    several = (
        members.groupBy("key", "root").count()
        .groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n_roots"))
        .where("n_roots > 1").select("key", "main")
    )
    open_members = stored(members.join(several, "key"), "open-keys")
    others = open_members.select(F.col("key").alias("key2"), F.col("fp").alias("fp2"), F.col("root").alias("root2"))
    late = (
        open_members.where("root <> main")
        .join(others, (F.col("key") == F.col("key2")) & (F.col("root") != F.col("root2")) & _close("fp", "fp2", max_distance))
        .select(F.col("root").alias("src"), F.col("root2").alias("dst"))
        .distinct()
    )
    merged = stored(components(late), "merged-components").select(F.col("node_id").alias("component_id"), F.col("component_id").alias("root"))
    known = first.unionByName(merged.select(F.col("component_id").alias("node_id"), "component_id")).distinct()
    return known.join(merged, "component_id", "left").select(
        F.col("node_id").alias("fp"), F.coalesce("root", "component_id").alias("root")
    ).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, fp and component_id, the least doc_id that links lead to. Rows
    that repeat a doc_id each get a row; a NULL doc_id names no component."""
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    by_print = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = by_print.join(fingerprint_components(prints, max_distance), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    roots = stored(roots, "fingerprint-roots")
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(roots.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table: doc_id, fingerprint as 16 hex digits, component_id."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that head their component: one document of each
    group stays, once. Rows with a NULL doc_id cannot head a group and go."""
    heads = near_duplicates(docs, shingle_words, max_distance).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"])
