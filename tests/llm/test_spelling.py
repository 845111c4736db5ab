"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import spelling
from orderlake.llm.tables import Workspace


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def grouped(counts, times=10):
    """(word, form, root, n, n_near, form_n) by comparing every pair."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= times * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def result(df):
    return [tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()]


def test_variants_match_a_comparison_of_all_pairs(spark):
    pick, counts = random.Random(1), {}
    for _ in range(60):
        word = "".join(pick.choices("abcdeé÷ÿ", k=pick.choice([7, 8, 9, 39, 40, 41, 42, 90])))
        for _ in range(8):
            counts[word] = 10 ** pick.randrange(1, 6) + pick.randrange(2)
            i = pick.randrange(len(word))
            word = word[:i] + pick.choice(["", "a", "bé", word[i] * 2]) + word[i + pick.randrange(2):]
    counts = {w: n for w, n in counts.items() if len(w) >= 7} | {"a" * k: 5 for k in range(7, 60)}
    found = result(spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), Workspace(spark, "test")))
    assert len(found) == len(counts)
    assert set(found) == grouped(counts)


def test_words_of_documents_with_slips(spark, scratch):
    """Made-up texts: mixed case, odd letters, digits inside words, a null id, nulls, an empty and a very long text."""
    pick = random.Random(2)
    vocabulary = ["".join(pick.choices("abcdefghijXYZÀéÿ÷", k=pick.randrange(5, 12))) for _ in range(40)]
    texts = [" ".join(pick.choices(vocabulary, k=50)) for _ in range(80)]
    rows = list(enumerate(texts)) + [(None, texts[0]), (900, None), (901, ""), (902, "İstanbul7abcdefgh_abcdefgh"), (903, "x" * 1_000_000), (904, "x" * 1_000_000)]
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, word string, n int")
    documents.write.parquet(f"{scratch}/documents.parquet")
    assert set(result(spelling.document_spellings(spark, scratch))) == grouped(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long"), Workspace(spark, "test")).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_neighbourhood_has_every_word_one_edit_away(letters):
    word, symbols = tuple(random.Random(letters).choices([1, 2, 3], k=letters)), 3
    near = {word} | {word[:i] + word[i + 1:] for i in range(letters)}
    near |= {word[:i] + (s,) + word[i + 1:] for i in range(letters) for s in (1, 2, 3)}
    near |= {word[:i] + (s,) + word[i:] for i in range(letters + 1) for s in (1, 2, 3)}
    codes = {int(spelling._code(spelling._polynomials(np.array([w], np.uint64).reshape(1, -1))[1][:, -1], len(w))[0]) for w in near}
    assert set(spelling.neighbourhood(np.array([word], np.uint64), symbols)[0].tolist()) == codes
