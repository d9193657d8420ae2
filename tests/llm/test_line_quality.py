import re
from collections import Counter

from pyspark.sql import functions as F

from quillstat.llm.line_quality import clean_documents, clean_lines

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(inside))


def test_counts_equal_plain_version(spark, documents, rows):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = clean_documents(documents).collect()
    assert len(got) == len(rows)
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(((r["doc_id"], *(r[n] for n in names)) for r in got), key=key) == sorted(
        ((r["doc_id"], *plain_counts(r["text"])) for r in rows), key=key)
    for r in got:
        n, repeated = r["n_words"], r["n_repeat_words"]
        assert r["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (r["kept"] and r["base_failed"])
    assert clean_documents(documents.limit(0)).count() == 0


def test_lines_fail_by_rule():
    good = "The ferry leaves at nine and reaches the island before noon."
    for bad in ("Home | News | Sport | Weather | About us", "Read more", "BUY!! NOW!! CHEAP!! TODAY!!",
                "© 2021 The Island Paper. All rights reserved.", "We use cookies to improve this site.",
                "go go go go go go go go."):
        assert clean_lines(f"{good}\n{bad}\n\n{good}") == (f"{good}\n\n{good}", len(bad)), bad
    # A long line stays without a full stop, and so does a sentence that names a licence among much else.
    long = " ".join(["word%d" % i for i in range(60)])
    assert clean_lines(f"{long}\n{long} cookie jar.")[1] == 0


def test_most_labelled_documents_are_judged_right(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = clean_documents(docs).where("n_words >= 50").join(labels, "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("share"))
    shares = dict(right.collect())
    assert shares[1] > 0.98 and shares[0] > 0.9, shares
