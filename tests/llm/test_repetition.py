import hashlib
import random

import numpy as np
import pytest

from quillstat.llm.repetition import collapse, find_runs, least_shared, repeated_phrases, run_digests


def plain_runs(words, min_exponent, min_length):
    """Every maximal stretch by trying all periods; a stretch keeps its smallest period."""
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        at = 0
        while at + q < len(words):
            if words[at] != words[at + q]:
                at += 1
                continue
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            if length >= max(min_length, min_exponent * q) and not any(
                    q % p == 0 and s <= at and at + length <= s + n for (s, n), p in found.items()):
                found[at, length] = q
            at = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def looped(rng, size, letters):
    words = []
    while len(words) < size:
        phrase = [rng.choice(letters) for _ in range(rng.randint(1, 6))]
        words += (phrase * rng.randint(1, 7))[:rng.randint(1, 30)]
    return words[:size]


@pytest.mark.parametrize("min_exponent,min_length", [(4, 6), (2, 1), (3, 20)])
def test_runs_of_many_texts_at_once_equal_plain_search(min_exponent, min_length):
    rng = random.Random(5)
    texts = [looped(rng, rng.randint(0, 90), "ab" if k % 2 else "abcdef") for k in range(120)]
    words = np.array([ord(w) for t in texts for w in t], dtype=np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    got = find_runs(words, owner, min_exponent, min_length).tolist()
    want, before = [], 0
    for t in texts:
        want += [[before + s, n, q] for s, n, q in plain_runs(t, min_exponent, min_length)]
        before += len(t)
    assert got == want and len(want) > 50


def test_shared_words_bound():
    assert least_shared(4, 6) == 5 and least_shared(2, 1) == 1


def test_collapse_keeps_first_periods():
    words = [w.encode() for w in "x a b a b a b a b y z z z z z z".split()]
    assert collapse(words, [(1, 8, 2), (10, 6, 1)]) == b"x a b y z"
    assert collapse(words[:2], []) == b"x a"


def test_documents_get_runs_and_collapsed_text(spark, documents, rows):
    got = {(r["doc_id"], r["collapsed"]): r["runs"] for r in repeated_phrases(documents).collect()}
    assert repeated_phrases(documents).count() == len(rows)
    for r in rows:
        words = (r["text"] or "").encode().split()
        want = plain_runs(words, 4, 6) if len(words) < 3000 else None
        if want is not None:
            key = r["doc_id"], collapse(words, want).decode()
            assert [tuple(run) for run in got[key]] == want
    assert repeated_phrases(documents.limit(0)).count() == 0


def test_digests(spark):
    text = "go on go on go on go on go on stop stop stop stop stop stop stop now"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "a " * 5)], "doc_id long, text string")
    one, two, three = run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one)[1:6] == (2, 10, 7, 1, 7000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,10,2\n10,7,1\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"go on stop now").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(two)[1:] == (0, None, None, None, None, empty, empty)
    assert three["n_runs"] == 0 and three["collapsed_sha256"] == hashlib.sha256(b"a a a a a").hexdigest()
