import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetrisk.llm import phrases


def expected(rows, longest, least, top):
    """The same by definition, from counts of all phrases."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, held in counts.items():
        candidates = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        rows = []
        for phrase, a in candidates.items():
            inside = (b for p, b in candidates.items() if len(p) > len(phrase) and any(p[k : k + len(phrase)] == phrase for k in range(len(p))))
            if any(100 * b >= 80 * a for b in inside):
                continue
            cuts = [(held[phrase[:k]], held[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, totals[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def corpus(count, seed):
    rng = random.Random(seed)
    words = ["New", "york", "city", "of", "the", "é", " x", "A", "a", "ß", "zz", "İ", "-", "b"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "?", " new york city "]
    return [("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "en", "de", None, "und", ""])) for _ in range(count)]


def table(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string").withColumn("count", F.lit("x")).withColumn("words", F.lit("x"))


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_collocations_match_their_definition(spark, monkeypatch):
    rows = corpus(150, 1) + [(None, "en"), ("", None), (". , ;", "xx"), ("word", "yy"), ("long " * 50_000, "zz")]
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 3000)
    assert found(phrases.collocations(table(spark, rows), least=5)) == expected([*rows], 4, 5, 2000)
    assert found(phrases.collocations(table(spark, rows), longest=3, least=3, top=4)) == expected(rows, 3, 3, 4)


def test_an_empty_table_has_no_collocations(spark):
    assert phrases.collocations(table(spark, [])).count() == 0


def test_quicksort_counts_every_frequent_prefix():
    rng = np.random.default_rng(2)
    rows, counts = rng.integers(0, 5, (3, 4000)), rng.integers(1, 4, 4000)
    held = Counter()
    for column, count in zip(rows.T.tolist(), counts.tolist(), strict=True):
        for size in range(1, 4):
            if 0 in column[:size]:
                break
            held[tuple(column[:size])] += count
    first, depth, totals = phrases.frequent_prefixes(rows, counts, rows[0].astype(np.uint16), 60)
    assert {tuple(rows[:d, f].tolist()): t for f, d, t in zip(first, depth, totals.tolist(), strict=True)} == {p: c for p, c in held.items() if c >= 60}
    assert len(first) == len({tuple(rows[:d, f].tolist()) for f, d in zip(first, depth, strict=True)})


def test_words_don_t_cross_texts():
    numbers, left, words = phrases.numbered_words(pa.array(["a b", "", None, "c", "d.B"]))
    assert [words[int(n) - 1].as_py() for n in numbers] == ["a", "b", "c", "d", "b"] and left.tolist() == [2, 1, 1, 1, 1]
