from collections import defaultdict

from quillstat.llm.mixing import mix_sources, mixed_documents

from .conftest import WORDS


def brute_targets(sizes):
    """Share the words by weight and take back what is above the caps, until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_sources, target = 1.5 * sum(sizes.values()), set(order), {}
    while True:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_sources}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full


def test_words_reach_targets(documents, rows):
    sizes, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        size = len(WORDS.findall(r["text"] or ""))
        sizes[r["source"]] += size
        largest[r["source"]] = max(largest[r["source"]], size)
    want = brute_targets(sizes)
    found = mix_sources(documents).collect()
    assert len(found) == len(rows)
    source = {r["doc_id"]: r["source"] for r in rows}
    taken = defaultdict(int)
    for r in found:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and abs(r["target"] - want[s]) < 1e-6 * (1 + want[s])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    for s, words in taken.items():
        assert abs(words - want[s]) <= largest[s] / 2 + 1
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(documents).collect()))


def test_many_small_documents_over_several_levels(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source",
                                        "repeat('w ', int(id % 7) + 1) AS text")
    found = mix_sources(docs).groupBy("source_size", "target").sum("taken").collect()
    assert len(found) == 2 and all(abs(r["sum(taken)"] - r["target"]) <= 4 for r in found)


def test_mixed_documents_and_empty_table(documents):
    mixed = mixed_documents(documents)
    assert set(documents.columns) <= set(mixed.columns)
    assert mixed_documents(documents.limit(0)).count() == 0
