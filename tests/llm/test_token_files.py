"""Token files: exact round trip against the tokenizer itself."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from catload.llm import token_files as T
from catload.session import run_dir


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, 1003).astype("<u4")
    for bits in (False, True):
        planes = T.to_planes(ids, bits)
        assert len(planes) == (32 if bits else 4)
        assert (T.from_planes(planes, len(ids)) == ids).all()


def test_each_word_is_encoded_once_and_ids_are_exact():
    # Texts made up for the test, with all kinds of white space beside blanks.
    beside = ["a", "é", "漢", "ひ", "“", "🙂", ".", "'ll", "7", " ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\ufeff", "<|endoftext|>"]
    texts = ["", " ", *(f"{x}{a} {b}y word, word's word_" for a in beside for b in beside for x in ("", "x"))]
    encoder, given = T.PieceEncoder(T.default_tokenizer()), []
    encode_words = encoder._word_ids
    encoder._word_ids = lambda words: given.extend(words.to_pylist()) or encode_words(words)
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in want]
    assert "word" in given and len(given) == len(set(given))
    assert encoder.encode([]) == []


def test_files_hold_every_id(spark, monkeypatch):
    monkeypatch.setattr(T, "BLOCK_IDS", 64)
    monkeypatch.setattr(T, "SEGMENT_IDS", 300)
    monkeypatch.setattr(T, "TEXT_AT_ONCE", 500)
    texts = ["Hello there,  two blanks", "", None, "a\n b\n\nc \x85 d e \x1c f", " leading and trailing ", "it's we'll 12 34x %% <|endoftext|> é ü 漢字 🙂 x",
             "word " * 3000, "\n", "\n \n a", "same text", "same text", "tab\tand  \t mixed   runs"]
    rows = [(i * 7 % 12, t, "x") for i, t in enumerate(texts)] + [(3, "repeated id", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    tokenizer = Tokenizer.from_file(T.default_tokenizer())
    want, start = {}, 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.setdefault(doc_id, []).append((start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    for bits in (False, True):
        folder = run_dir(spark, "test-tokens")
        T.write_token_files(docs, folder, T.default_tokenizer(), bits)
        got = {}
        for r in T.read_documents(spark, folder).orderBy("start").collect():
            got.setdefault(r["doc_id"], []).append((r["start"], r["n_tokens"], r["ids_crc32"]))
        repeated = {k: {x[1:] for x in v} for k, v in got.items()}
        assert repeated == {k: {x[1:] for x in v} for k, v in want.items()}
        assert {k: v for k, v in got.items() if k != 3} == {k: v for k, v in want.items() if k != 3}
        chunks = spark.read.parquet(f"{folder}/chunks").orderBy("start").collect()
        assert [c["start"] for c in chunks] == np.cumsum([0, *(c["n_ids"] for c in chunks)])[:-1].tolist()
    assert T.token_round_trip(docs.limit(0)).count() == 0
