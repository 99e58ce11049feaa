import os
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from fleetrisk.llm import byte_pairs as B

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", "a", "a<|endoftext|>b <|endoftext|>", "\x1c\x1d a\x85b c   x", "  a  \n\n b\t\tc", "'s 'S don't we'll", "日本語テスト🙂🙂é́", "x" * 5000, "aaaa " * 50,
    " " * 3000, "!?" * 999, "\x00\x01", "１２３ ²³ Ⅷ", "​᠎﻿ a", "aabaabaab" * 30, "antidisestablishmentarianism",
]


@pytest.fixture(scope="module")
def encoding():
    return B.load_encoding(PATH)


def test_same_ids_and_text_as_the_tokenizers_library(encoding):
    library = Tokenizer.from_file(PATH)
    for text in ODD:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoding.encode(text) == ids, text[:40]
        assert encoding.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
    cut = encoding.encode("日本語")[:-1]
    assert encoding.decode(cut) == library.decode(cut, skip_special_tokens=False)


def test_documents(spark, sf001, encoding):
    library = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = B.document_token_digests(spark, sf001, os.environ["TOKENIZER_DIR"]).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == sha256(texts[r.doc_id].encode()).hexdigest()


def test_round_trip_of_rows(spark, encoding):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*ODD, None])] + [(None, "again", "x"), (0, "", "x")], "doc_id long, text string, token_ids string")
    encoded = B.encode_documents(docs, encoding)
    back = B.decode_documents(encoded, encoding)
    assert sorted((r.doc_id or -1, r.text) for r in back.collect()) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    assert B.encode_documents(docs.limit(0), encoding).count() == 0
