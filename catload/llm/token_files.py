"""Token ids of documents in files of bit-plane shuffled, compressed blocks.

Ids are unsigned 32-bit integers. A block of ``BLOCK_IDS`` ids is transposed
into planes: plane k holds bit k (or byte k) of every id of the block. Planes
of high bits are nearly constant and shrink to almost nothing, and a reader
that needs a narrow type may skip them. Each plane is compressed with zstandard
on its own. Byte planes are the default: they come out smaller and faster.

Files are Parquet tables in two folders. ``segments`` has one row for some
whole documents in a row: their ids and token counts, and the segment's blocks.
``chunks`` is the index: for every block the number of its first id in the
whole corpus, how many ids it holds, its size, and the segment and block number
where it is found. Segments are in ascending doc_id order.
"""

from __future__ import annotations

import codecs
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from catload.session import run_dir
from catload.sources.tables import read_table

BLOCK_IDS = 1 << 16
#: A segment ends with the document that reaches this many ids.
SEGMENT_IDS = 1 << 20
END_ID = 0
ZSTD_LEVEL = 3
#: Characters of text that a task encodes at a time, if there are several texts. Each different word among them is encoded once.
TEXT_AT_ONCE = 1 << 23

SEGMENT_SCHEMA = "part int, segment int, doc_ids array<long>, n_tokens array<long>, n_ids array<int>, planes array<array<binary>>"
DOCUMENT_SCHEMA = "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long"

#: A blank, Latin letters and the marks after them, which byte-level tokenizers always take apart in this way.
PLAIN_WORD = "^ (?P<word>[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)(?P<marks>[!-/:-@\\[-`{-~]*)$"
#: The character that byte-level tokenizers write for each byte: itself if it can be seen, else one from 256 on.
SEEN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = "".join(chr(b if b in SEEN else 256 + sum(x not in SEEN for x in range(b))) for b in range(256))
BLANK = BYTE_CHARACTERS[ord(" ")]


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, piece by piece between
    blanks: each different piece of a portion of texts is encoded once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = CharDelimiterSplit(" ")
        vocabulary = self.tokenizer.get_vocab()
        self.leads = np.zeros(max(vocabulary.values()) + 1, bool)
        self.leads[[i for token, i in vocabulary.items() if token.startswith(BLANK)]] = True

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        ids = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.empty(0, "<u4"), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters alone with a blank before each, from the
        tokenizer's model. A word begins at each token that begins with a blank."""
        if not len(words):
            return self._ids([])
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " ")[0].as_buffer()
        written = codecs.charmap_decode(joined, "strict", BYTE_CHARACTERS)[0].replace(BLANK, f" {BLANK}")
        ids = np.array(self.words.encode_batch_fast([BLANK + written], add_special_tokens=False)[0].ids, "<u4")
        return ids, np.diff(np.flatnonzero(self.leads[ids]), append=len(ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces, bounds = split_at_blanks(texts)
        pieces = pieces.dictionary_encode()
        plain = pc.extract_regex(pieces.dictionary, PLAIN_WORD)
        words, marks = (pc.struct_field(plain, k).dictionary_encode() for k in ("word", "marks"))
        others = pieces.dictionary.filter(plain.is_null()).to_pylist()
        # All that was encoded lies in one row of parts. A piece has two of them: a word and its marks, or all of it and nothing.
        encoded = self._word_ids(words.dictionary), self._ids([*marks.dictionary.to_pylist(), *others, ""])
        ids, sizes = (np.concatenate(x) for x in zip(*encoded, strict=True))
        n_words, nothing = len(words.dictionary), len(sizes) - 1
        is_plain = plain.is_valid().to_numpy(zero_copy_only=False)
        parts = np.full((len(plain), 2), nothing)
        parts[is_plain, 0] = words.indices.drop_null().to_numpy()
        parts[is_plain, 1] = n_words + marks.indices.drop_null().to_numpy()
        parts[~is_plain, 0] = np.arange(nothing - len(others), nothing)
        order = parts[pieces.indices.to_numpy()].reshape(-1)
        upto = np.append(0, np.cumsum(sizes[order]))
        at = np.repeat((np.cumsum(sizes) - sizes)[order] - upto[:-1], sizes[order]) + np.arange(upto[-1])
        data = ids[at].tobytes()
        return [data[a:b] for a, b in pairwise((4 * upto[2 * bounds]).tolist())]


def split_at_blanks(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in a row, and where each text begins and the last one ends among them.

    A piece begins with a single blank between two characters that are not white
    space: the tokenizer never joins text across it. Blanks beside characters of the
    ranges that hold other white space (U+0080 to U+00BF, U+1000 to U+3FFF) don't count."""
    joined = pa.array(texts, pa.large_string())
    starts = np.frombuffer(joined.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8, starts[-1])
    is_blank = data == ord(" ")
    filled = starts[1:][np.diff(starts) > 0]
    is_blank[filled - 1] = False
    is_blank[starts[:-1][np.diff(starts) > 0]] = False
    at = np.flatnonzero(is_blank)
    seen, pair, triple, quad = ((data >= a) & (data <= b) for a, b in ((0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xEF), (0xF0, 0xF4)))
    after = (seen | pair | triple | quad)[at + 1]
    at = at[after & (seen[at - 1] | pair[at - 2] | triple[at - 3] | quad[at - 4])]
    offsets = np.sort(np.concatenate([starts, at]), kind="stable")
    pieces = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), joined.buffers()[2])
    return pieces, np.arange(len(starts)) + np.searchsorted(at, starts)


@lru_cache(maxsize=1)
def encoder_of_process(tokenizer_file: str) -> PieceEncoder:
    """One encoder serves all tasks of a worker process, so that the vocabulary is read once."""
    return PieceEncoder(tokenizer_file)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Transpose ids into 4 byte planes, or 32 bit planes, lowest first, each compressed."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1) if bits else rows.T
    compress = zstandard.ZstdCompressor(level=ZSTD_LEVEL).compress
    return [compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block; the number of planes tells their kind."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(expand(p), np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def _in_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """doc_ids and texts, at most TEXT_AT_ONCE characters together unless one text is longer."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or ""
            if texts and size + len(text) > TEXT_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
        yield ids, texts


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, bits: bool = False) -> None:
    """Encode ``docs`` (doc_id, text; NULL text is empty, other columns are
    ignored), end each document with ``END_ID``, and write ``segments`` and
    ``chunks`` under ``folder``, which must not hold them yet. NULL doc_ids
    come first; rows that repeat a doc_id follow one another."""
    tokenizer_file = os.path.abspath(tokenizer_file)
    names = [f.split()[0] for f in SEGMENT_SCHEMA.split(", ")]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.list_(pa.binary()))]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = encoder_of_process(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids, data, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(data), "<u4")
            blocks = [ids[a : a + BLOCK_IDS] for a in range(0, len(ids), BLOCK_IDS)]
            values = part, number, doc_ids, [len(d) // 4 for d in data], list(map(len, blocks)), [to_planes(b, bits) for b in blocks]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        for ids, texts in _in_portions(batches):
            for doc_id, encoded in zip(ids, encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                data.append(encoded + end)
                size += len(encoded) // 4 + 1
                if size >= SEGMENT_IDS:
                    yield row()
                    doc_ids, data, size, number = [], [], 0, number + 1
        if doc_ids:
            yield row()

    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(f"{folder}/segments")
    blocks = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments").select(
        "part", "segment", F.posexplode(F.arrays_zip("n_ids", F.transform("planes", lambda b: F.aggregate(b, F.lit(0), lambda n, p: n + F.length(p))).alias("n_bytes")))
    ).select("part", "segment", F.col("pos").alias("block"), F.col("col.n_ids").cast("long").alias("n_ids"), F.col("col.n_bytes").alias("n_bytes"))
    # First ids: a running sum over the parts' totals (one row for each task that wrote), and one inside each part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("segment", "block").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    chunks = blocks.withColumn("within", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(parts, "part")
    chunks.select((F.col("base") + F.col("within")).alias("start"), "n_ids", "n_bytes", "part", "segment", "block").write.parquet(f"{folder}/chunks")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files: one row per document with doc_id, start (number of
    its first id in the corpus), n_tokens and ids_crc32, its end id included."""
    names = [f.split()[0] for f in DOCUMENT_SCHEMA.split(", ")]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, segment, doc_ids, n_tokens, n_ids, planes = (c[i] for c in batch.columns)
                data = memoryview(np.concatenate([from_planes(p.as_py(), n.as_py()) for p, n in zip(planes, n_ids, strict=True)])).cast("B")
                sizes = n_tokens.values.to_numpy()
                at = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), sizes.tolist(), strict=True)]
                same = lambda x: pa.array([x.as_py()] * len(sizes), pa.int32())
                yield pa.RecordBatch.from_arrays([same(part), same(segment), doc_ids.values, pa.array(at), n_tokens.values, pa.array(sums, pa.int64())], names)

    docs = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments").mapInArrow(decoded, DOCUMENT_SCHEMA)
    firsts = spark.read.parquet(f"{folder}/chunks").where("block = 0").select("part", "segment", F.col("start").alias("first"))
    return docs.join(firsts, ["part", "segment"]).select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every row of ``documents`` as token files and read them back."""
    return token_round_trip(read_table(spark, tables_dir, "documents"))


def token_round_trip(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder; what ``read_documents`` finds there."""
    folder = run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, folder, default_tokenizer())
    return read_documents(docs.sparkSession, folder)
