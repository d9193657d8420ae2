import random
import re
from collections import Counter

import pytest

from quillstat.llm import spelling


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, min_count=5):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
                     if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if is_near(v, w)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def texts_with_variants(seed=11):
    rng = random.Random(seed)
    texts = []
    for _ in range(60):
        word = "".join(rng.choice("abéÀ") for _ in range(rng.randint(6, 9)))
        n = 5
        for _ in range(rng.randint(1, 4)):
            texts.append(f"{word.upper() if word.isascii() else word} " * n)
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + "c" + word[at:], word[:at] + word[at + 1:], word[:at] + "c" + word[at + 1:]])
            n *= 5
    return [*texts, None, "", "a" * 9000 + " ", *["a" * 8999 + " 漢字 waters-Übersee"] * 5, *["a" * 9000] * 5]


def test_lookup_finds_all_words_one_error_apart(monkeypatch):
    monkeypatch.setattr(spelling, "LOOKUPS", 7)
    rng = random.Random(2)
    words = list({"".join(rng.choice("abé") for _ in range(rng.choice([6, 7]))) for _ in range(500)})
    lookups = words[::3] + ["abbaXa"]
    found = sorted(zip(*(x.tolist() for x in spelling.one_error_apart(words, lookups, 6))))
    assert found == [(i, j) for i, a in enumerate(lookups) for j, b in enumerate(words)
                     if min(len(a), len(b)) == 6 and is_near(a, b)]


@pytest.mark.parametrize("portion", [20_000, 10])
def test_variants_equal_comparison_of_all_words(spark, monkeypatch, portion):
    monkeypatch.setattr(spelling, "PORTION", portion)
    texts = texts_with_variants()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = spelling.spelling_variants(docs).collect()
    want = plain_variants(texts)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert max(len(w) for w, *_ in want) == 9000 and any(f and f != r for _, f, r, *_ in want)


def test_variants_of_documents(spark, documents, rows):
    got = {tuple(r) for r in spelling.spelling_variants(documents).collect()}
    assert got == plain_variants([r["text"] for r in rows]) and len(got) > 100
    assert spelling.spelling_variants(documents.limit(0)).count() == 0
