import itertools
import random
import re

import numpy as np

from fleetrisk.llm import near_duplicates as N
from fleetrisk.llm.components import connected_components
from fleetrisk.llm.text_arrays import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text, size):
    words = WORD.findall((text or "").translate(FOLD))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    """Every pair compared; rows are (doc_id, text)."""
    sets = {doc: shingles(text, size) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {doc: (len(s), find(doc), find(doc) == doc) for doc, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited_copies(count, seed=3):
    """One text and copies with ever more words replaced, so that many pairs lie around the threshold."""
    pick = random.Random(seed)
    base = [f"w{pick.randrange(10**6)}" for _ in range(150)]
    for k in range(count):
        words = list(base)
        for _ in range(k % 12):
            words[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
        yield " ".join(words)


def test_matches_every_pair_compared(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 3, 85)
    assert result(N.near_duplicate_components(spark, sf001)) == expected


def test_odd_rows_and_a_group_larger_than_one_block(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_DOCUMENTS", 40)
    texts = [*edited_copies(150), None, "", " \t\n", "one", "ONE", "one two", "one two three", "One  two\nthree", "Élan élan a", "élan élan a", "same same same same same", "same same same"]
    rows = [(k * 3, t, "x") for k, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    found = N.near_duplicates(docs, shingle_words=3, min_percent=85)
    assert found.count() == len(rows)
    assert result(found) == brute_force([r[:2] for r in rows], 3, 85)


def test_blocks_of_near_copies_do_not_meet(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_DOCUMENTS", 10)
    group = spark.createDataFrame([(k, 0, 5, 6) for k in range(60)], "doc_id long, group long, n long, blocks int")
    links = spark.createDataFrame([(k, 0) for k in range(1, 60)], "a long, b long")
    assert N._open_meetings(group, links).isEmpty()
    # Two documents that aren't linked yet meet the other 58 in all of their blocks.
    met = N._open_meetings(group, links.where("a < 58")).collect()
    assert {(r.i, r.j) for r in met} == {(0, j) for j in range(1, 7)}
    assert len(met) == 2 * 6 + 58 and all(sum(r.doc_id == k for r in met) == 1 for k in range(58))


def test_rows_without_id_and_empty_table(spark):
    schema = "doc_id long, text string"
    found = N.near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "z y x w v")], schema))
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in found.collect() if r.component_id) == [(-1, 4, False), (4, 4, True)]
    assert N.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_signature_estimates_similarity():
    ring = N.numbered_ring(512)
    values = mix(np.arange(1500, dtype=np.uint64))
    same = N.signature(values[:1000], ring, 512) == N.signature(values[250:1250], ring, 512)
    assert abs(same.mean() - 0.6) < 0.08


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id * 7 as a", "(id - 1) * 7 as b")
    assert {(r.id, r.component) for r in connected_components(links).collect()} == {(k * 7, 0) for k in range(1, 200)}
