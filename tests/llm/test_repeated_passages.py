import random
from hashlib import sha256

import numpy as np

from fleetrisk.llm import repeated_passages as R


def brute_force(rows, size=R.PASSAGE):
    """The first document of every passage, and then each text's bytes covered by passages of earlier ones."""
    texts = {doc: (text or "").encode() for doc, text in rows}
    first = {}
    for doc in sorted(texts):
        for k in range(len(texts[doc]) - size + 1):
            first.setdefault(texts[doc][k : k + size], doc)
    found = {}
    for doc, text in texts.items():
        gone, end = set(), 0
        for k in range(len(text) - size + 1):
            if first[text[k : k + size]] < doc:
                gone.update(range(max(end, k), k + size))
                end = k + size
        spans = sum(k - 1 not in gone for k in gone)
        found[doc] = (len(text), len(gone), spans, sha256(bytes(b for k, b in enumerate(text) if k not in gone)).hexdigest())
    return found


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert result(R.document_passages(spark, sf001)) == brute_force(rows)


def test_odd_rows(spark):
    pick = random.Random(4)
    parts = ["".join(pick.choice("abcé ") for _ in range(n)) for n in (48, 49, 50, 51, 60, 200)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 300, "ab" * 60, parts[5], parts[5], "x" + parts[5][:120] + "y", parts[5][60:] + parts[5][:60]]
    texts += ["".join(pick.choice(parts) + pick.choice(["", "-", "🙂"]) for _ in range(4)) for _ in range(60)] + [parts[4] * 3000]
    rows = [(k - 5, t, b"x", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[:20]], "doc_id long, text string, kept binary, key int").repartition(7)
    found = R.remove_repeated_passages(docs)
    assert found.count() == len(rows) + 20
    assert result(found) == brute_force([r[:2] for r in rows])


def test_without_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    found = R.remove_repeated_passages(spark.createDataFrame([(None, "a" * 80), (3, "a" * 80), (None, "a" * 80)], schema))
    assert [r.n_removed for r in found.collect()] == [0, 0, 0]
    assert R.remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0


def test_a_passage_in_a_third_of_all_documents_is_in_no_bucket(spark, monkeypatch):
    pick = random.Random(6)
    licence = "".join(pick.choice("abcdefgh ") for _ in range(400))
    own = ["".join(pick.choice("ijklmnop ") for _ in range(pick.randint(0, 150))) for _ in range(600)]
    rows = [(k, text + (licence[k % 5 :] if k % 3 == 0 else "") + own[k - 1][:70]) for k, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(R.remove_repeated_passages(docs)) == brute_force(rows)
    largest = []
    for share in (R.COMMON_SHARE, 2.0):
        monkeypatch.setattr(R, "COMMON_SHARE", share)
        strings = next(R._common_strings(docs.toArrow().to_batches())).column("string").to_numpy().view(np.uint64)
        data, bounds = R.utf8(docs.toArrow().column("text").combine_chunks())
        largest.append(np.unique(R._stretches(data, bounds, R.Lookup(strings))[3], return_counts=True)[1].max())
    assert largest[0] < 10 and largest[1] > 150
