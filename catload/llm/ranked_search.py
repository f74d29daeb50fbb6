"""Ranked lexical search turned round: the documents stream past the queries.

The queries (items) are few and the documents many, so the inverted index is
made over the terms of the items and sent to every task. Each document's term
counts pass through it once and give the document's score for every item that
shares a term. A task keeps a heap of the best documents for each item; the
heaps of all tasks are merged at the end. Nothing else is shuffled.

Term weights need counts over the whole corpus, so the term counts are stored
first and read again for the scores. Items are taken in blocks of bounded size,
with one pass over the documents for each.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from catload.session import stored
from catload.sources.tables import read_table

BEST = 10
#: Bounds of a block of items, whose index and heaps every task holds.
BLOCK_BYTES = 8 << 20
BLOCK_ITEMS = 50_000

#: A-Z become a-z; other ASCII characters but digits and letters separate terms.
TERM_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())

COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
BEST_SCHEMA = "item int, doc_id long, score long"
#: Where documents without an id stand among equal scores: after all others.
NO_ID = 2**63


class ItemIndex(NamedTuple):
    """Inverted index over the items: for term t, ``items[first[t]:first[t + 1]]`` hold it."""

    vocabulary: dict[bytes, int]
    first: np.ndarray
    items: np.ndarray
    item_ids: list


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def index_items(rows: list[tuple]) -> ItemIndex:
    """Index (item_id, text) rows. Rows that share an item_id are one item; items without terms are left out."""
    held: dict = {}
    for item_id, text in rows:
        held.setdefault(item_id, set()).update(terms_of(text.encode("utf-8", "replace") if text else None))
    held = {i: terms for i, terms in held.items() if terms}
    vocabulary: dict[bytes, int] = {}
    pairs = np.array([(vocabulary.setdefault(t, len(vocabulary)), n) for n, terms in enumerate(held.values()) for t in terms], np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    first = np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1))
    return ItemIndex(vocabulary, first, pairs[:, 1], list(held))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Store for every row of ``docs`` (doc_id, text) its number of terms and how often each indexed term occurs."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [f.split()[0] for f in COUNTS_SCHEMA.split(", ")]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            n_terms, ends, terms, counts = [], [0], [], []
            for text in batch.column(1):
                found = terms_of(text.as_buffer().to_pybytes() if text.is_valid else None)
                tally = Counter(found)
                shared = known.keys() & tally.keys()
                terms.extend(map(known.__getitem__, shared))
                counts.extend(map(tally.__getitem__, shared))
                n_terms.append(len(found))
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_terms, pa.int64()), *lists], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
    return stored(rows.mapInArrow(counted, COUNTS_SCHEMA), "term-counts")


def term_weights(counts: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """floor(1000 ln((2 N + 2) / (2 df + 1))) for each indexed term; one number per term comes to the driver."""
    found = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toPandas()
    weights = np.zeros(n_terms, np.int64)
    weights[found["term"].to_numpy(np.int64)] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found["df"].tolist()]
    return weights


def best_of_tasks(counts: DataFrame, index: ItemIndex, weights: np.ndarray, n_docs: int, all_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents for each item that every task finds among its own."""
    sent = counts.sparkSession.sparkContext.broadcast((index.first, index.items, weights, len(index.item_ids)))
    names = [f.split()[0] for f in BEST_SCHEMA.split(", ")]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, items, weights, n_items = sent.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        to_beat = np.ones(n_items, np.int64)  # the least score that can enter an item's heap
        for batch in batches:
            doc_ids, lengths = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            sizes = pc.list_value_length(batch.column(2)).to_numpy()
            terms, tf = (c.flatten().to_numpy().astype(np.int64) for c in batch.columns[2:])
            norm = np.repeat(np.array([10 + 90 * n * n_docs // all_terms for n in lengths], np.int64), sizes)
            gains = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
            shared = first[terms + 1] - first[terms]
            end = 0
            for doc_id, size in zip(doc_ids, sizes.tolist(), strict=True):
                at, end = end, end + size
                n = shared[at:end]
                places = np.arange(n.sum()) + np.repeat(first[terms[at:end]] - (np.cumsum(n) - n), n)
                scores = np.zeros(n_items, np.int64)
                np.add.at(scores, items[places], np.repeat(gains[at:end], n))
                for item in np.flatnonzero(scores >= to_beat).tolist():
                    heap, entry = heaps[item], (int(scores[item]), -(NO_ID if doc_id is None else doc_id))
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        to_beat[item] = max(1, heap[0][0])
        rows = [(item, None if key == -NO_ID else -key, score) for item, heap in enumerate(heaps) for score, key in heap]
        for at in range(0, len(rows), 10_000):
            columns = zip(*rows[at : at + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)], names)

    return counts.where(F.size("terms") > 0).mapInArrow(best, BEST_SCHEMA)


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each of ``items``
    (item_id, text): item_id, rank (from 1), doc_id, score.

    A document gains from each distinct term that it shares with the item, the
    more the rarer the term is in the corpus and the more often it occurs in
    the document, with less for long documents. Scores are integers; equal
    ones rank by ascending doc_id, a NULL doc_id last. Only scores above 0
    count, so an item may have fewer than ``k`` rows, or none.

    NULL and empty texts have no terms. Rows of ``items`` with one item_id,
    NULL included, are one item; repeated rows of ``docs`` each rank. Other
    columns are ignored.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_distinct("item_id").alias("n")).first()
    n_blocks = max(1, math.ceil((size["bytes"] or 0) / BLOCK_BYTES), math.ceil(size["n"] / BLOCK_ITEMS))
    by_rank = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = None
    for block in range(n_blocks):
        index = index_items([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()])
        counts = count_terms(docs, index.vocabulary)
        corpus = counts.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.sum("n_terms").alias("terms")).first()
        weights = term_weights(counts, len(index.vocabulary), corpus["docs"])
        heaps = best_of_tasks(counts, index, weights, corpus["docs"], corpus["terms"] or 1, k)
        ids = docs.sparkSession.createDataFrame(
            list(enumerate(index.item_ids)), StructType([StructField("item", IntegerType()), items.schema["item_id"]]), verifySchema=False)
        merged = heaps.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
        part = merged.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best rows of ``documents`` for each item of ``benchmark``, to see what training data lies closest to a test."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


# Reference SQL (DuckDB dialect) for documents_for_items.
DOCUMENTS_FOR_ITEMS_SQL = r"""
WITH doc_words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM doc_words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM doc_words GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, corpus GROUP BY term, docs),
item_terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms)))) AS BIGINT) AS score
    FROM item_terms JOIN tf USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
