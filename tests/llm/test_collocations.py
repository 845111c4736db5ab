"""Collocations against a count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from orderlake.llm import collocations
from orderlake.llm.tables import Workspace


def ranked(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            totals[lang] += len(w)
            for n in range(1, 5):
                counts[lang].update(tuple(w[i: i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        best = []
        for p, a in candidates.items():
            if p not in hidden:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: passages that recur whole or in part, common words, odd separators, no language, nulls and empty texts."""
    pick = random.Random(4)
    vocabulary = ["".join(pick.choices("abcdÉéx", k=3)) for _ in range(25)]
    passages = [pick.choices(vocabulary, k=pick.randrange(2, 9)) for _ in range(25)]

    def text():
        out = []
        for _ in range(pick.randrange(12)):
            out += pick.choice(passages)[pick.randrange(2):] if pick.random() < 0.7 else [vocabulary[int(25 * pick.random() ** 3)]]
        return "".join(w + pick.choice([" "] * 12 + ["  ", "\t", ", ", ".", "\n"]) for w in out)
    return [(pick.choice(["en", "en", "de", None, ""]), text()) for _ in range(500)] + [("en", None), (None, ""), ("fr", "one two"), ("en", "so it is " * 3000), ("xx", None)]


@pytest.mark.parametrize("top", [5, 40, 2000])
def test_best_phrases_match_a_full_count(spark, rows, top):
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    found = collocations.collocations(documents, Workspace(spark, "test"), top, 5).collect()
    assert sorted(tuple(r) for r in found) == ranked(rows, top, 5)


def test_documents_with_production_settings(spark, rows, scratch):
    spark.createDataFrame(rows, "lang string, text string").write.parquet(f"{scratch}/documents.parquet")
    found = collocations.document_collocations(spark, scratch)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == ranked(rows, 2000, 30)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string"), Workspace(spark, "test")).count() == 0
