"""Whole jobs on the smallest tables against plain computations of the same results."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from quillstat.llm import (decontaminate, language, line_quality, main_text, mixing, near_duplicates, secrets,
                           toxicity, vector_search, warc)

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_archive_of_pages(spark, folder):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    want = {}
    for page, payload in pages.items():
        to = first[payload] if len(payload) >= 100 and first[payload] != page else None
        want[page] = (len(payload), hashlib.sha256(payload).hexdigest(), "response" if to is None else "revisit", to)
    got = by_id(warc.page_archive(spark, folder), "page_id")
    assert {p: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for p, r in got.items()} == want


def test_secrets_of_documents(spark, folder, texts):
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rules = [("assign", assign, 1, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
             ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    got = by_id(secrets.document_secrets(spark, folder))
    assert set(got) == set(texts)
    for doc, text in texts.items():
        spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, rule, group, least) in enumerate(rules)
                       for m in rule.finditer(text) if len(m[group]) >= least)
        row = got[doc]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[1] == i for s in spans) for i in range(3)]
        assert row["base_sha256"] == sha(",".join(s[2] for s in spans))
        assert {s[2] for s in spans} <= set(row["spans"].split(","))


def test_main_texts_of_pages(spark, folder):
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = by_id(main_text.page_texts(spark, folder), "page_id")
    assert {p: r["url"] for p, r in got.items()} == pages
    for row in got.values():
        assert row["n_chars"] == len(row["text"])
        assert all(block == " ".join(block.split()) and block for block in row["text"].split("\n\n") if row["text"])


def test_mix_of_documents(spark, folder, texts):
    sources = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = defaultdict(int)
    for doc, text in texts.items():
        held[sources[doc]] += len(WORD.findall(text))
    order = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(held.values()), set(order), {}
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * held[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * held[s] for s in full}
        left -= sum(2 * held[s] for s in full)
        open_ -= full
    got = by_id(mixing.document_mix(spark, folder))
    taken, longest = defaultdict(int), defaultdict(int)
    for doc, row in got.items():
        source = sources[doc]
        assert (row["size"], row["source_size"]) == (len(WORD.findall(texts[doc])), held[source])
        assert row["target"] == pytest.approx(target[source]) and row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
        longest[source] = max(longest[source], row["size"])
    assert set(got) == set(texts)
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in order)


def test_components_of_documents(spark, folder, texts):
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        sets[doc] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    root = {doc: doc for doc in texts}
    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    got = by_id(near_duplicates.document_components(spark, folder))
    assert {d: (r["n_shingles"], r["component_id"], r["kept"]) for d, r in got.items()} == {
        d: (len(sets[d]), root[d], root[d] == d) for d in texts}


def test_benchmark_passages_of_documents(spark, folder, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = word.findall((item["text"] or "").translate(LOWER))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item["item_id"]))
    lengths = {len(w) for w in windows}
    got = by_id(decontaminate.benchmark_overlap(spark, folder))
    assert set(got) == set(texts)
    for doc, text in texts.items():
        words, hit, items = word.findall(text.translate(LOWER)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i:i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        row = got[doc]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (
            len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_nearest_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    column = next(c for c in rows[0].asDict() if isinstance(rows[0][c], list))
    vectors = {r["vec_id"]: np.floor(256 * np.array(r[column], float)).astype(int) for r in rows}
    want = set()
    for query in (v for v in vectors if v % 50 == 0):
        scores = sorted((-int(vectors[query] @ other), v) for v, other in vectors.items() if v != query)
        want |= {(query, i + 1, v, -score) for i, (score, v) in enumerate(scores[:5])}
    got = vector_search.nearest_by_product(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_counts_behind_line_quality(spark, folder, texts):
    got = by_id(line_quality.document_quality(spark, folder))
    assert set(got) == set(texts)
    for doc, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = got[doc]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"],
                row["base_failed"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                        len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row["kept"])


def test_predictions_name_the_rows_they_did_not_learn_from(spark, folder, texts):
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    spoken = by_id(language.document_languages(spark, folder))
    toxic = by_id(toxicity.document_toxicity(spark, folder))
    assert set(spoken) == set(toxic) == set(texts)
    for doc, text in texts.items():
        check = zlib.crc32(str(doc).encode())
        assert spoken[doc]["held_out"] == (check % 3 == 1) and toxic[doc]["held_out"] == (check % 5 == 0)
        assert (spoken[doc]["lang_pred"] == "und") == (not any(map(str.isalpha, text)))
        assert 0 <= spoken[doc]["score"] <= 1 and 0 <= toxic[doc]["score"] <= 1
        assert toxic[doc]["predicted"] == (toxic[doc]["score"] >= 0.5)
    judged = [spoken[d]["lang_pred"] == langs[d] for d in texts if spoken[d]["held_out"] and langs[d]]
    assert np.mean(judged) > 0.9
