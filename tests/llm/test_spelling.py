"""Spelling variants against plain Python, on made-up words."""

import random

import pytest

from indexflow.llm.spelling import document_words, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts, letters, least, ratio):
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    close = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: c[0] if c and words[c[0]] >= ratio * words[w] else None for w, c in close.items()}
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(close[w]), words[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize(("letters", "least", "ratio", "block"), [(6, 5, 5, 20_000), (6, 5, 5, 40), (1, 1, 2, 15)])
def test_variants(spark, letters, least, ratio, block):
    rng = random.Random(block)
    counts = {}
    for _ in range(250):
        word = "".join(rng.choice("anbéoÿ" if rng.random() < 0.8 else "thing\U0001f600") for _ in range(rng.choice([1, 5, 6, 6, 7, 8])))
        for _ in range(3):
            counts[word] = rng.choice([1, 4, 5, 6, 25, 130, 700])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "ab", "n"]) + word[i + 1 :] or "a"
    counts["long" * 400] = counts["long" * 399 + "lon"] = counts["x" + "long" * 400] = 6
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 9
    got = spelling_variants(spark.createDataFrame(rows, "word string, n string"), "word", letters, least, ratio, block).collect()
    want = plain(counts, letters, least, ratio)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ Straße don't x9y"), (2, None), (3, ""), (None, "A\tB")], "doc_id long, text string")
    assert sorted((r.word for r in document_words(docs).collect())) == sorted(["ÉtÉ", "straße", "don", "t", "x", "y", "a", "b"])
    assert spelling_variants(document_words(docs.limit(0))).count() == 0
