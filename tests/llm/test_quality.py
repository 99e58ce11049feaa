import os
import re
from collections import Counter

from fleetrisk.llm import quality as Q

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


def test_documents(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = {r.doc_id: r for r in Q.document_quality(spark, sf001).collect()}
    assert found.keys() == docs.keys()
    for doc, r in found.items():
        counts = plain_counts(docs[doc])
        assert tuple(r[c] for c in COUNTS) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)
    good = [found[d].kept for d, q in labels.items() if q == 1 and not found[d].base_failed]
    poor = [found[d].kept for d, q in labels.items() if q == 0]
    assert sum(good) / len(good) > 0.99
    assert sum(poor) / len(poor) < 0.35


def test_short_clean_passages_are_kept(spark):
    text = """The rain came over the hills in the morning, and the river rose with the rain. The people of the village took the animals
    to the hills, and the children went with the animals. In the evening the rain was over, and the people went to the river
    to see the fields. The fields were under the water, but the houses were dry. The next day the water went down, and the
    people and the animals came back to the village."""
    words = text.split()
    passages = [(n, " ".join(words[:n])) for n in range(50, 81, 5)]
    found = Q.judge_quality(spark.createDataFrame([*passages, (1, "one two three four five, " * 11)], "doc_id long, text string"), Q.read_ranks(RANKS)).collect()
    assert min(r.token_entropy for r in found if r.doc_id > 1) < 5
    assert {r.doc_id for r in found if r.kept} == {n for n, _ in passages}


def test_odd_rows(spark):
    texts = [None, "", " \n\t", "a b c a b c", "x\nx\n\n \n \nx", "é🙂 ##", "the " * 50000, "\x0b\x0c a\x85b" + " \t" * 700_000, "Слово за слово. " * 3, "文字"]
    rows = [(k, t, 7) for k, t in enumerate(texts)] + [(None, "a", 7), (0, None, 7)]
    found = Q.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), Q.read_ranks(RANKS))
    assert found.count() == len(rows)
    by_id = {r.doc_id: r for r in found.where("doc_id > 0").collect()}
    for k, text in enumerate(texts[1:], 1):
        assert tuple(by_id[k][c] for c in COUNTS) == plain_counts(text) if k != 6 else by_id[k].n_repeat_words == 50000
    assert (by_id[8].script, by_id[9].script) == ("cyrillic", "other") or by_id[9].script == "han"
    assert found.limit(0).count() == 0
