"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
import re
from collections import Counter

import pytest

from marketlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] or len(a) == len(b) and a[at + 1:] == b[at + 1:])


def by_all_pairs(texts):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs and max(n[v] for v in vs) >= 2 * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 10))) for _ in range(400)]
    # A word of 100,000 letters and its variants, rows of one letter, and upper-case letters beyond A-Z.
    words += ["x" * i for i in range(4, 40)] + ["Écoles", "écoles", "ÉCOLES", "÷×÷×÷"]
    long = "".join(rng.choice("abcdefgh") for _ in range(100_000))
    lines = [" ".join(rng.choices(words, [1 / (i % 90 + 1) for i in range(len(words))], k=400)) for _ in range(60)]
    variants = [long, long, long[:70_000] + "x" + long[70_001:], long[:-1], long[1:], long[:50_000] + long[50_001:]]
    return lines + [",".join(variants)] * 3 + ["", None, "1 2 3", "Hello, hello!HELLO_hellö hello hellö hellö"]


@pytest.mark.parametrize("levels", [32, 5])
def test_equals_all_pairs(spark, texts, levels):
    docs = spark.createDataFrame([(t, "other", i) for i, t in enumerate(texts)], "text string, word string, n int")
    found = spelling.spelling_variants(docs.repartition(3), levels=levels).collect()
    want = by_all_pairs(texts)
    assert len(found) == len(want) > 300
    assert {tuple(r) for r in found} == want


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
