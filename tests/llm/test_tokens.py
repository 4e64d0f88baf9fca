"""BPE encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from strata.llm import bpe, token_files

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
ODD = [None, "", " ", "a", "  two  blanks \n\n x", "<|endoftext|> in text", "éá ß 中文 😀", "it's we'll", "x" * 5000, "ANKARA VALİLİĞİ. VALİLİĞİ, İ. İ"]


@pytest.mark.parametrize("name", FILES)
def test_long_texts_equal_the_library(name):
    tokenizer = bpe.load_tokenizer(bpe.tokenizer_file(name))
    cache, rng = bpe.WordCache(tokenizer), random.Random(1)
    alphabets = ("ab", "abcdefgh ", "the an'sxyz.,!  \n\t", "éèé  aß😀中文'll ", "0123456789.- ", "   \n\t\x1c\x85a")
    for _ in range(150):
        text = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 900)))
        wanted = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode_long(cache, [text], rng.choice((8, 40, 100)))[0].tolist() == wanted
        assert np.frombuffer(cache.ids([text])[0], np.uint32).tolist() == wanted


@pytest.mark.parametrize("name", FILES)
def test_many_texts_together_equal_the_library(name):
    tokenizer = bpe.load_tokenizer(bpe.tokenizer_file(name))
    cache, rng = bpe.WordCache(tokenizer), random.Random(3)
    parts = ["the", "Été", "слово", "词", "İ", "e\u0301", "\u0301", "'ll", "12", "x.y", ".", ",", "..", "“", "”", "\u3000", "\xa0", "\u2003"]
    parts += [" ", " ", " ", "\n", "\n\n", "\r\n", "\t", ". ", ", ", ".\n"]
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(100)]
        wanted = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in cache.ids(texts)] == wanted
        assert [ids.tolist() for ids in bpe.encode_long(cache, texts, 30)] == wanted


@pytest.mark.parametrize("name", FILES)
def test_every_letter_before_a_point(name):
    tokenizer = bpe.load_tokenizer(bpe.tokenizer_file(name))
    cache = bpe.WordCache(tokenizer)
    texts = [f"a{c}. {c}, b" for c in map(chr, range(0x3000)) if c.isalpha()]
    wanted = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in cache.ids(texts)] == wanted


@pytest.mark.parametrize("name", FILES)
def test_columns_round_trip(spark, name):
    path = bpe.tokenizer_file(name)
    tokenizer = bpe.load_tokenizer(path)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    for row in bpe.decode(bpe.encode(docs, path, leaf=1000), path).collect():
        wanted = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, np.uint32).tolist() == wanted
        assert row.decoded == tokenizer.decode(wanted, skip_special_tokens=False)
    for row in bpe.token_round_trip(docs, path).collect():
        ids = tokenizer.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.token_round_trip(docs.limit(0), path).collect() == []


def test_codes_give_any_range():
    rng = np.random.default_rng(2)
    ids = rng.choice([3, 200, 70_000, 2**31], 5000).astype(np.uint32)
    codes = token_files.Codes.pack(ids)
    assert codes.read(0, 5000).tolist() == ids.tolist()
    for a in rng.integers(0, 5000, 100):
        assert codes.read(a, a + 1).tolist() == [ids[a]]
        assert codes.read(a, min(5000, a + 700)).tolist() == ids[a : a + 700].tolist()
    assert token_files.Codes.pack(ids[:0]).read(0, 0).tolist() == []


def test_token_files_read_back(spark):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    tokenizer = bpe.load_tokenizer(path)
    rows = [(7 * i % 31, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_index(spark, docs, path).collect()}
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_file_index(spark, docs.limit(0), path).collect() == []
