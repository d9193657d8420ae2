import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.llm import language, toxicity
from quillstat.llm.deobfuscate import DISGUISED, CharacterModel, lattice, restore


def brute_count(word, scores, unknown):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in scores]
        best.append(max(options) if options else
                    (best[-1][0] + unknown, best[-1][1] - len(word[end - 1].encode())))
    return -best[-1][1]


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = language.fold(F.col("doc_id"), 3) == 1
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "123 !?"), (-4, "\x00"), (-5, "the"), (-7, "½"), (-8, "5² = 25"),
                                 (-6, "жщ ыъэ юяж " * 20)],
                                "doc_id long, text string")
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out).select("doc_id", "text").union(odd), model)
    known = found.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in known) > 0.97 * len(known)
    assert not any(r["rejected"] for r in known)
    rest = {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in found.where("doc_id < 0").collect()}
    assert rest.pop(-6)[1]
    assert rest == {**{i: ("und", True) for i in (-1, -2, -3, -4, -7, -8)}, -5: ("en", False)}


def test_probabilities_sum_to_one():
    keys, _ = language.sequences(["abab abba", "baab"])
    shared, n = np.unique(keys, return_counts=True)
    model = language.kneser_ney(["x"], np.zeros(len(shared), np.int64), shared, n)
    letters = np.array([ord(c) for c in " ab"], dtype=np.uint64)
    context = np.uint64((ord("a") << 32) + (ord("b") << 16) + (ord("a") << 48))
    assert 0.75 < np.exp(model.log_probabilities(context + letters)).sum() <= 1.0001


def test_small_language_keeps_all_its_sequences(spark, monkeypatch):
    # Made-up text: one language with 700,000 different sequences, each seen more often than those of the other.
    letters = np.random.default_rng(5).integers(0x4E00, 0x9F00, 700_000).astype(np.uint32)
    large = letters.tobytes().decode("utf-32-le")
    small = "kleine sprache mit wenig text"
    docs = spark.createDataFrame([(1, large, "zh"), (2, large, "zh"), (3, small, "de")],
                                 "doc_id long, text string, lang string")
    monkeypatch.setattr(language, "RANGE_CELLS", 500_000)
    model = language.learn_languages(docs)
    assert model.langs == ["de", "zh"]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()}
    assert found == {1: "zh", 2: "zh", 3: "de"}
    parts = [np.unique(language.sequences(x)[0], return_counts=True) for x in ([small], [large, large])]
    whole = language.kneser_ney(
        model.langs, np.repeat([0, 1], [len(p[0]) for p in parts]), *map(np.concatenate, zip(*parts)))
    for level, want in zip(model.levels, whole.levels, strict=True):
        assert np.array_equal(level.keys, want.keys) and np.array_equal(level.contexts, want.contexts)
        assert np.allclose(level.log_p, want.log_p) and np.allclose(level.log_rest, want.log_rest)


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([("nice and plain words " * 9, "en"), ("\u4e00\u4e8c\u4e09\u56db" * 40, "zh"),
                                  ("\U00020000" * 99, "rare")], "text string, lang string")
    model = language.learn_languages(docs)
    assert model.decide(["nice \U0001F600\U0001F600\U0001F600\U0001F600", "\U00020001" * 5])[0] == ["en", "rare"]
    # Each language is measured by its own texts.
    assert np.isfinite(model.usual).all() and len(set(model.usual[:, 0])) == 3


def test_nothing_to_learn(documents):
    model = language.learn_languages(documents.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(documents, model).collect()} == {"und"}


def test_disguised_words_are_restored():
    model = CharacterModel([("rubbish", 5), ("silly", 50), ("the", 50), ("little", 9), ("stone", 9)])
    for hidden, plain in (("rubb1sh", "rubbish"), ("s.i.l.l.y", "silly"), ("siiillly", "silly"), ("5tone", "stone")):
        assert restore(DISGUISED.search(f"oh {hidden} !")[0], model) == plain


def test_restoring_equals_search_over_all_readings():
    model = CharacterModel([("gaggle", 3), ("bottle", 5), ("battles", 2), ("silly", 4), ("lib", 7)])

    def score(text):
        marked = f"^^{text}$"
        return sum(model.step(marked[i - 2:i], marked[i]) for i in range(2, len(marked)))
    for word in ("6a66le", "b0ttt1e", "8at+1es", "5i111y", "1|b", "666"):
        readings = map("".join, itertools.product(*lattice(word)))
        assert score(restore(word, model)) == pytest.approx(max(map(score, readings)))


def test_long_disguises_read_like_plain_words():
    model = CharacterModel([("trash", 50), ("you", 90), ("are", 90), ("silly", 50)])
    long = "tr" + "a" * 1000 + "sh"
    assert restore(DISGUISED.search(long)[0], model) == "trash"
    spaced = " ".join("youaretrash" * 20)
    found = toxicity.spaced_features(spaced, toxicity.Restorer(model))
    assert {"you", "are", "trash"} <= found
    assert toxicity.token_features(long, toxicity.Restorer(model)) >= {"trash"}


def test_rare_words_of_all_texts_help_restoring(spark):
    common = " ".join("".join(chr(97 + i // 15 ** k % 15) for k in range(4)) for i in range(25_000))
    docs = spark.createDataFrame([(1, common, 0), (2, common, 0), (3, "zuv zuv", 0), (4, "zuw", None), (5, None, None)],
                                 "doc_id long, text string, toxic int")
    counts = toxicity.learn_toxicity(docs).characters.counts
    assert (counts["^^z"], counts["zuv"], counts["zuw"]) == (2, 1, 1)
    only = toxicity.learn_toxicity(docs.where("doc_id < 3"), docs.where("doc_id > 2")).characters
    assert only.counts["^^_"] == 2 and restore("2uv", only) == "zuv"


def test_toxic_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'en'").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    labelled = docs.join(labels, "doc_id")
    held_out = language.fold(F.col("doc_id"), 5) == 0
    model = toxicity.learn_toxicity(labelled.where(~held_out))
    scored = toxicity.score_toxicity(labelled.where(held_out), model).join(labels, "doc_id").collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored) > 0.95 * len(scored)
    # Disguised on purpose for this test.
    odd = spark.createDataFrame([(1, "what an 1d10t and a m0r0n, t r a s h"), (2, None), (3, "")],
                                "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(odd, model).collect()}
    assert score[1] > 0.5 > score[2] == score[3]
