"""Benchmark passages in training documents, found in a positional inverted index.

The index is a table of segments. A segment covers some thousand documents,
whose words are numbered through, and lists for every indexed term the
positions where it occurs. Terms are the words that the benchmark uses; other
words take up a position but are not stored.

A benchmark passage is searched for as windows of consecutive words. Within a
segment, a window's candidates are the positions of its term that is rarest in
the whole corpus, shifted back by the term's place in the window; they are then
intersected with the shifted lists of its other terms, rarest first. What is
left are exact phrase matches, or with ``slop`` above zero also proximity
matches, where each further term may stand up to ``slop`` words off its place.

Every segment is searched where it is stored; only matches are shuffled. The
benchmark is taken in blocks of bounded size, each with an index of its terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catload.session import stored
from catload.sources.tables import read_table

WINDOW_WORDS = 10
#: Bytes of benchmark text whose windows and terms are sent to the tasks at once.
BLOCK_BYTES = 8 << 20
SEGMENT_DOCUMENTS = 4096
SEGMENT_WORDS = 1 << 20
#: Empty positions between the documents of a segment, so that no match crosses over.
GAP = 32
MAX_SLOP = 16
CANDIDATES_AT_ONCE = 1 << 21

#: A-Z become a-z; other ASCII characters but digits and letters separate words.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())

INDEX_SCHEMA = (
    "row_ids array<long>, doc_ids array<long>, starts array<int>, n_words array<int>,"
    "terms array<int>, counts array<int>, positions array<int>"
)
MATCH_SCHEMA = "row_id long, item_id string, start int, n_words int, exact boolean"


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


class PhraseSet(NamedTuple):
    """Windows of benchmark items over numbered terms."""

    vocabulary: dict[bytes, int]
    terms: np.ndarray  # window x place; -1 beyond a short window's end
    lengths: np.ndarray
    items: np.ndarray  # number of the window's item
    item_ids: list[str]


def phrase_set(items: list[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS) -> PhraseSet:
    """All windows of the items; one of fewer words is one window, one without words has none."""
    vocabulary: dict[bytes, int] = {}
    rows, owners = [], []
    for number, (_, text) in enumerate(items):
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)]
        for at in range(max(min(len(ids), 1), len(ids) - window_words + 1)):
            window = ids[at : at + window_words]
            rows.append(window + [-1] * (window_words - len(window)))
            owners.append(number)
    terms = np.array(rows, np.int64).reshape(-1, window_words)
    return PhraseSet(vocabulary, terms, (terms >= 0).sum(axis=1), np.array(owners, np.int64), ["" if i is None else str(i) for i, _ in items])


def _segment(docs: list[tuple[int, int | None, np.ndarray]]) -> dict[str, list]:
    sizes = np.array([len(ids) for _, _, ids in docs], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes + GAP)[:-1]))
    ids = np.concatenate([x for _, _, x in docs])
    places = np.arange(len(ids)) + np.repeat(np.arange(len(docs)) * GAP, sizes)
    ids, places = ids[ids >= 0], places[ids >= 0]
    order = np.argsort(ids, kind="stable")
    terms, counts = np.unique(ids, return_counts=True)
    return {"row_ids": [r for r, _, _ in docs], "doc_ids": [d for _, d, _ in docs], "starts": starts, "n_words": sizes,
            "terms": terms, "counts": counts, "positions": places[order]}


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Index ``docs`` (row_id, doc_id, text) for the given terms and store it."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [f.split()[0] for f in INDEX_SCHEMA.split(",")]
    types = [pa.list_(pa.int64() if f.endswith("<long>") else pa.int32()) for f in INDEX_SCHEMA.split(",")]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(docs: list) -> pa.RecordBatch:
            made = _segment(docs)
            return pa.RecordBatch.from_arrays([pa.array([made[n]], t) for n, t in zip(names, types, strict=True)], names)

        lookup, held, size = known.value.get, [], 0
        for batch in batches:
            for row_id, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = words_of(text)
                held.append((row_id, doc_id, np.fromiter((lookup(w, -1) for w in words), np.int32, len(words))))
                size += len(words)
                if len(held) >= SEGMENT_DOCUMENTS or size >= SEGMENT_WORDS:
                    yield row(held)
                    held, size = [], 0
        if held:
            yield row(held)

    return stored(docs.select("row_id", "doc_id", "text").mapInArrow(segments, INDEX_SCHEMA), "phrase-index")


def term_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """How often each term occurs in the whole corpus; one number per benchmark term."""
    pairs = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    found = pairs.groupBy("t.terms").agg(F.sum("t.counts").alias("n")).toPandas()
    counts = np.zeros(n_terms, np.int64)
    counts[found["terms"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def _search(segment: dict[str, np.ndarray], places: np.ndarray, terms: np.ndarray, lengths: np.ndarray, slop: int):
    """(window, start, exact) of every match; places and terms are sorted rarest first."""
    counts = np.zeros(int(max(terms.max(initial=0), segment["terms"].max(initial=0))) + 1, np.int64)
    counts[segment["terms"]] = segment["counts"]
    first = np.cumsum(counts) - counts
    positions = segment["positions"].astype(np.int64)
    postings = np.repeat(segment["terms"].astype(np.int64), segment["counts"]) << 32 | positions
    n = counts[terms[:, 0]]
    live = np.flatnonzero(n)
    for part in np.split(live, np.flatnonzero(np.diff(np.cumsum(n[live]) // CANDIDATES_AT_ONCE)) + 1):
        window = np.repeat(part, n[part])
        nth = np.arange(len(window)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
        start = positions[first[terms[window, 0]] + nth] - places[window, 0]
        exact = np.ones(len(window), bool)
        for k in range(1, terms.shape[1]):
            more = lengths[window] > k
            wanted = start + places[window, k]
            base = terms[window, k] << 32
            at = np.searchsorted(postings, base + np.maximum(wanted - slop, 0))
            near = (at < len(postings)) & (postings[np.minimum(at, len(postings) - 1)] <= base + wanted + slop) & (wanted + slop >= 0)
            if slop:
                at = np.searchsorted(postings, base + np.maximum(wanted, 0))
                exact &= ~more | ((at < len(postings)) & (postings[np.minimum(at, len(postings) - 1)] == base + wanted))
            kept = near | ~more
            window, start, exact = window[kept], start[kept], exact[kept]
        yield window, start, exact


def find_phrases(index: DataFrame, phrases: PhraseSet, slop: int = 0) -> DataFrame:
    """Matches of the windows in the index: row_id, item_id, start (word number
    in the document), n_words, exact. Overlapping matches of one item and kind
    are one row."""
    if not 0 <= slop <= MAX_SLOP:
        raise ValueError(f"slop must lie between 0 and {MAX_SLOP}")
    counts = term_counts(index, len(phrases.vocabulary))
    rarity = np.where(phrases.terms >= 0, counts[phrases.terms], np.iinfo(np.int64).max)
    places = np.argsort(rarity, axis=1, kind="stable")
    terms = np.maximum(np.take_along_axis(phrases.terms, places, axis=1), 0)
    sent = index.sparkSession.sparkContext.broadcast((places, terms, phrases.lengths, phrases.items, phrases.item_ids))
    names = [f.split()[0] for f in MATCH_SCHEMA.split(", ")]

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, terms, lengths, items, item_ids = sent.value
        for batch in batches:
            for i in range(batch.num_rows):
                segment = {n: batch.column(n)[i].values.to_numpy(zero_copy_only=False) for n in batch.schema.names}
                for window, start, exact in _search(segment, places, terms, lengths, slop):
                    item, end = items[window], start + lengths[window]
                    doc = np.searchsorted(segment["starts"], start + places[window, 0], side="right") - 1
                    order = np.lexsort((end, start, exact, item, doc))
                    item, start, end, exact, doc = (x[order] for x in (item, start, end, exact, doc))
                    new = np.ones(len(item), bool)
                    new[1:] = (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
                    head = np.flatnonzero(new)
                    if not len(head):
                        continue
                    end = np.maximum.reduceat(end, head)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(segment["row_ids"][doc[head]]), pa.array([item_ids[x] for x in item[head]], pa.string()),
                        pa.array((start[head] - segment["starts"][doc[head]]).astype(np.int32)),
                        pa.array((end - start[head]).astype(np.int32)), pa.array(exact[head]),
                    ], names)

    columns = ["row_ids", "starts", "terms", "counts", "positions"]
    return index.select(*columns).mapInArrow(matches, MATCH_SCHEMA)


def hit_words(matches: DataFrame) -> DataFrame:
    """Per row_id: n_hit (words inside any match, each once), item_ids (sorted)."""
    before = Window.partitionBy("row_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.withColumn("end", F.col("start") + F.col("n_words"))
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    return (
        spans.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", covered)))
        .groupBy("row_id").agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit,
    item_ids. ``items`` has item_id and text; a NULL item_id counts as ''.
    NULL texts have no words. Other columns are ignored."""
    docs = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / BLOCK_BYTES))
    if n_blocks > 1:
        docs = stored(docs, "numbered-documents")  # every block must see the same row ids
    found, index = None, None
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).select("item_id", "text")
        phrases = phrase_set([tuple(r) for r in part.collect()], window_words)
        index = build_index(docs, phrases.vocabulary)
        if len(phrases.items):
            matches = find_phrases(index, phrases)
            found = matches if found is None else found.unionByName(matches)
    rows = index.select(F.explode(F.arrays_zip("row_ids", "doc_ids", "n_words")).alias("d")).select(
        F.col("d.row_ids").alias("row_id"), F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").cast("long").alias("n_words")
    )
    if found is None:
        return rows.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    return rows.join(hit_words(found), "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` held against ``benchmark``: doc_id, n_words,
    n_hit, n_items, items_sha256 (of the comma-joined item ids), contaminated."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``items``, with their
    columns. A row whose doc_id is NULL cannot be referred to and stays."""
    hit = contamination(docs, items).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)
