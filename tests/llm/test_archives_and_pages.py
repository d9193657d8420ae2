import hashlib
import random

import pytest

from quillstat.llm.main_text import extract_main_text, main_text, page_lines, text_between_surges
from quillstat.llm.warc import coalesced, read_records, write_archives

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div>
<article><h1>Fish &amp; chips</h1><p>First   line<br>goes <b>on</b>.<div class="ad">Buy</div><p>No.</p>
<p>Last &#233; one</p><section class="comments"><p>I like it</p></section></article>
<aside>More</aside><footer>&copy; me</footer></body></html>"""


def test_article_blocks_only():
    assert main_text(PAGE) == "Fish & chips\n\nFirst line goes on.\n\nNo.\n\nLast é one"


def test_page_without_marked_article():
    body = "<p>" + "A sentence of the text. " * 5 + "</p>"
    html = f"<div id=menu><a href=x>Home</a></div><div><a href=y>One link</a></div>{body}{body}<footer>f</footer>"
    assert main_text(html) == "\n\n".join([("A sentence of the text. " * 5).strip()] * 2)


TEXT = "A sentence of the article that is long enough. "


@pytest.mark.parametrize("html", [
    f'<article class="post share-enabled"><p>{TEXT}</p><p>{TEXT}</p></article>',
    f'<div class="content has-sidebar"><article><p>{TEXT}</p><p>{TEXT}</p></article><div class="sidebar">More</div></div>',
    f'<article><p>{TEXT}</p><section id="related-work"><p>{TEXT}</p></section></article>',
    f'<article><p>{TEXT}</p><p><a href="x">{TEXT}</a></p></article><div class="comments"><p>{TEXT * 9}</p></div>',
    f'<div class="widget"><p>{TEXT}</p><p>{TEXT}</p></div><p><a href="x">Next page</a></p>',
    f'<p>{TEXT}</p><p><a href="x">{TEXT}</a></p><p class="ad">Buy</p><p hidden>No</p>' ])
def test_article_text_is_never_lost(html):
    want = TEXT.strip() if html.endswith("<p hidden>No</p>") else "\n\n".join([TEXT.strip()] * 2)
    assert main_text(html) == want


def plain_kept(lines):
    """Windows one by one: a line stays if a chain of windows with text joins it to a surge."""
    sizes = [n for _, n in lines]
    windows = {i: sum(sizes[max(i, 0):i + 3]) for i in range(-2, len(lines))}
    surge = min(40, max(windows.values(), default=0))
    kept = []
    for i, (line, _) in enumerate(lines):
        chain, first, last = {i - 2, i - 1, i}, i - 2, i
        while windows.get(first - 1, 0) > 0 and windows[first] > 0:
            first -= 1
        while windows.get(last + 1, 0) > 0 and windows[last] > 0:
            last += 1
        near = [k for k in range(max(first, 0), min(last + 3, len(lines))) if sizes[k]]
        if near and near[0] <= i <= near[-1] and all(windows[k] > 0 for k in chain) and max(
                windows[k] for k in range(first, last + 1)) >= surge:
            kept.append(line)
    return kept


def test_windows_decide_as_in_plain_version(spark, data_root):
    rng = random.Random(1)
    for _ in range(400):
        lines = [(str(i), rng.choice([0, 0, 0, 5, 30])) for i in range(rng.randint(0, 25))]
        assert text_between_surges(lines) == plain_kept(lines), lines
    for row in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").select("html").collect():
        assert text_between_surges(page_lines(row[0] or "")) == plain_kept(page_lines(row[0] or ""))


def test_odd_pages(spark):
    pages = spark.createDataFrame(
        [(1, "u", None), (2, None, ""), (3, "u", "<article><p>cut of"), (4, "u", "<a 'b"), (4, "u", "<a 'b")],
        "page_id long, url string, html string").selectExpr("*", "'x' AS text", "1 AS n_chars")
    found = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect())
    assert found == [(1, "", 0), (2, "", 0), (3, "cut of", 6), (4, "", 0), (4, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    big, small = "é\r\n\r\n" * 60, "tiny"
    rows = [(5, "http://a", big), (2, "http://b", big), (9, None, big), (3, "x", small), (4, "x", small),
            (6, "y", None), (7, "y", ""), (None, "z", "no id"), (8, "line\nbreak", "WARC/1.1\r\n\r\n" * 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS offset")
    index = write_archives(pages, str(tmp_path / "archive"))
    found = {r["page_id"]: r for r in read_records(index, str(tmp_path / "archive")).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        r, payload = found[page_id], (html or "").encode()
        assert r["payload_bytes"] == len(payload) and r["intact"]
        assert r["payload_digest"] == hashlib.sha256(payload).hexdigest()
        copy = page_id in (5, 9)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if copy else ("response", None))
        assert r["html"] == (None if copy else html or "")
    some = read_records(index.where("page_id IN (2, 8)"), str(tmp_path / "archive"))
    assert sorted(r["page_id"] for r in some.collect()) == [2, 8]
    assert write_archives(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_neighbouring_ranges_are_one_read():
    assert coalesced([(0, 10), (10, 5), (1 << 20, 7)]) == [(0, 15, 2), (1 << 20, (1 << 20) + 7, 1)]
