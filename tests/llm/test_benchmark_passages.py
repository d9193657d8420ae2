import re

from quillstat.llm import decontaminate as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return [(m[0], m.start(), m.end()) for m in WORD.finditer(
        "".join(c.lower() if c.isascii() else c for c in text or ""))]


def brute(texts, items):
    windows = {}
    for item, text in items:
        w = [x[0] for x in words(text)]
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    for text in texts:
        found, hit, ids = words(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                items_here = windows.get(tuple(x[0] for x in found[i:i + size]))
                if items_here:
                    ids |= items_here
                    hit |= set(range(i, i + size))
        yield len(found), [found[i][1] for i in sorted(hit)], [found[i][2] for i in sorted(hit)], sorted(ids)


def test_hits_match_window_search(spark, rows, data_root, monkeypatch):
    items = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").collect()]
    items += [(901, "Zwölf Boxkämpfer!"), (902, None), (903, "?!"), (901, "Zwölf Boxkämpfer!"), (904, "zwölf")]
    texts = [r["text"] for r in rows] + [
        "a ZWÖLF, boxkämpfer; zwölf b", "😀 zwölf", "Some " + (items[0][1] or "").upper() + " more", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = dict(enumerate(brute(texts, items)))
    # Characters beyond ASCII keep their case, so ZWÖLF and zwölf differ.
    assert want[len(rows)][3] == [904] and want[len(rows) + 2][3]
    for bound in (dc.MAX_PATTERN_BYTES, 4000):
        monkeypatch.setattr(dc, "MAX_PATTERN_BYTES", bound)
        found = dc.find_passages(docs, benchmark).collect()
        assert {r["doc_id"]: (r["n_words"], r["starts"], r["ends"], r["items"]) for r in found} == want
    assert dc.find_passages(docs.limit(0), benchmark).count() == 0
    assert dc.find_passages(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_items_without_id_are_found(spark):
    docs = spark.createDataFrame([(1, "say open sesame twice")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "Open sesame")], "item_id long, text string")
    assert [tuple(r) for r in dc.find_passages(docs, benchmark).collect()] == [(1, 4, [4, 9], [8, 15], [])]


def test_every_row_comes_back_from_a_large_benchmark(spark, monkeypatch):
    texts = [(1, "red apple"), (1, "green pear"), (1, "green pear"), (None, "red apple"), (None, "plum"), (2, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "apple"), (2, "pear"), (3, "red"), (4, "green")], "item_id long, text string")
    want = sorted(map(str, dc.find_passages(docs, benchmark).collect()))
    monkeypatch.setattr(dc, "MAX_PATTERN_BYTES", 40)
    assert len(want) == len(texts) and sorted(map(str, dc.find_passages(docs, benchmark).collect())) == want
