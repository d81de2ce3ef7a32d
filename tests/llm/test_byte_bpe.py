import hashlib
import random

import pytest
import tiktoken

from carepulse.llm.byte_bpe import PATTERN, decode_ids, encode_texts, merge, read_ranks, round_trip, vocabulary_path


@pytest.fixture(scope="module")
def ranks():
    with open(vocabulary_path(), "rb") as file:
        return read_ranks(file.readlines())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts(documents):
    import pyarrow.parquet as pq
    rnd = random.Random(3)
    odd = [None, "", " ", "\n\n  x", "it's I'LL <|endoftext|>", "漢字かな" * 400, "a" * 3000, "abab" * 900, "\x00\x85 ", "🙂👩‍👩‍👧", "é" * 900, "1234567 ½ ²", "".join(map(chr, rnd.choices(range(32, 0xD000), k=3000)))]
    return odd + pq.read_table(f"{documents}/documents.parquet")["text"].to_pylist()[:300]


def test_merging_equals_the_library(ranks, library):
    rnd = random.Random(4)
    for n in [*range(1, 30), 150, 199, 200, 201, 450] * 8:
        piece = "".join(rnd.choices("abcdehinorstu", k=n))
        assert merge(piece.encode(), ranks) == library.encode_ordinary(piece)


def test_digests_and_round_trip(spark, texts, library):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r[0]: r[1:] for r in round_trip(docs).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    back = {r.doc_id: bytes(r.text).decode() for r in decode_ids(encode_texts(docs)).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_empty_table(spark):
    assert round_trip(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
