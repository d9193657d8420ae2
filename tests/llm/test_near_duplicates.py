import numpy as np

from quillstat.llm import near_duplicates as nd
from quillstat.llm.components import connected_components
from quillstat.llm.idfilter import likely_members

from .conftest import WORDS


def shingles(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def brute_components(texts):
    """Smallest id reachable over pairs of similar sets, from all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in texts if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if min(len(sets[a]), len(sets[b])) * 100 < 80 * max(len(sets[a]), len(sets[b])):
                continue
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_components_match_all_pairs(documents, rows):
    want = brute_components({r["doc_id"]: r["text"] for r in rows if r["doc_id"] is not None})
    found = nd.near_duplicates(documents).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == want[r["doc_id"]]
            assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_group_of_edited_copies_cut_into_blocks(spark, monkeypatch):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(90):
        words = list(base)
        for _ in range(int(random.integers(0, 16))):
            words[int(random.integers(0, 120))] = f"x{int(random.integers(0, 10**6))}"
        texts[i] = " ".join(words)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 2000)
    found = nd.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    want = brute_components(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want


def test_estimate_follows_similarity():
    random = np.random.default_rng(1)
    pool = random.integers(0, 1 << 63, 3000, dtype=np.uint64)
    bits = [nd.packed_bits(nd.minima(pool[a:a + 1000])) for a in (0, 250, 2000)]
    near, far = nd.estimated_similarity(bits[0], np.stack(bits[1:]))
    assert abs(near - 0.6) < 0.15 and abs(far) < 0.15


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_empty_table(documents):
    assert nd.near_duplicates(documents.limit(0)).count() == 0


def test_id_filter_keeps_all_members_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")
    kept = likely_members(rows, rows.where("doc_id % 100 = 3"), "doc_id")
    assert kept.where("doc_id % 100 = 3").count() == 200 and kept.count() < 220
    assert likely_members(rows, rows.limit(0), "doc_id").count() == 0
