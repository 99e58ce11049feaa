import pytest

from fleetrisk.llm import mixing as M


def expected_targets(sizes, weights=M.SOURCE_WEIGHTS, budget=M.BUDGET, most=M.MOST_EPOCHS):
    """Share by weight, stop those above their limit, share what is left again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = budget * sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > most * sizes[s]}
        if not above:
            return target | share
        target |= {s: most * sizes[s] for s in above}
        open_ -= above
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 1000, None: 5}, {"a": 0, "b": 7}, {"a": 0}, {"é": 900, "Z": 10, "z": 40, "": 3, "b": 500}, {f"s{k}": k * k for k in range(30)}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in M.source_targets(rows).collect()}
    expected = expected_targets(sizes)
    assert found.keys() == expected.keys()
    assert all(abs(found[s] - expected[s]) < 1e-6 for s in sizes)


def test_documents_fill_the_targets(spark, sf001):
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = M.document_mix(spark, sf001).collect()
    assert rows and len(rows) == len(sources)
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[sources[r.doc_id]] = taken.get(sources[r.doc_id], 0) + r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    # Whole epochs come first: where a source is used more than once, each of its documents is.
    assert all(r.taken >= r.size for r in rows if r.target >= r.source_size)
    assert sorted(rows) == sorted(M.document_mix(spark, sf001).collect())


def test_quality_decides_who_is_taken_first(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 2 = 0, 'plain words only here', '#### %%%% word ||||') as text", "if(id < 3000, 'b', 'a') as source")
    rows = M.mix_sources(docs, weights=(9.0, 1.0), budget=0.5).where("source_size = 12000").collect()
    good, bad = (sum(r.taken > 0 for r in rows if r.doc_id % 2 == k) for k in (0, 1))
    assert good > 5 * max(bad, 1)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, size string, key string"
    rows = [(1, None, "a", "x", "x"), (2, "", None, "x", "x"), (None, "a b", None, "x", "x"), (3, "a b", "a", "x", "x"), (3, "a b", "a", "x", "x"), (4, "w " * 100000, "b", "x", "x")]
    found = M.mix_sources(spark.createDataFrame(rows, schema))
    assert sorted(r.size for r in found.collect()) == [0, 0, 2, 2, 2, 100000]
    assert M.mix_sources(spark.createDataFrame([], schema)).count() == 0
