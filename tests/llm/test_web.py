"""Web archives as exact round trips, and URL rules against trying every rule."""

import base64
import hashlib

from civicload.llm import url_filter, warc
from civicload.llm.queries import URL_RULES
from civicload.sources.publish import new_folder

PAGES = [
    (1, "http://Www.Example.org/a", "<p>one</p>"), (2, "http://example.org/b?x=1", "<p>one</p>"), (3, "http://www.example.org/a", "zwei ü\r\n\r\n"),
    (4, None, None), (5, "", ""), (6, "no scheme", "x" * 300_000), (7, "http://ü.example/é ?%20", "\r\n\r\nWARC/1.1"), (8, "http://a.b/\r\nX: y", "<p>one</p>"),
]


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame([(*p, i) for i, p in enumerate(PAGES)], "page_id long, url string, html string, last int")
    folder = new_folder(spark, "warc")
    captures = warc.write_archives(pages, folder)
    index = warc.write_index(captures, block_captures=2)
    got = {r.page_id: r for r in warc.read_records(warc.look_up(index, pages.select("url")), folder).collect()}
    assert len(got) == len(PAGES)
    last = {html or "": page for page, _, html in PAGES}
    for page, url, html in PAGES:
        data, r = (html or "").encode(), got[page]
        revisit = last[html or ""] != page
        assert (r.url, r.record_type, r.refers_to) == (url, "revisit" if revisit else "response", last[html or ""] if revisit else None)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.payload == (None if revisit else data)
    one = warc.look_up(index, spark.createDataFrame([("http://www.example.org/a",)], "url string"))
    assert {r.page_id for r in one.collect()} == {1, 3}
    assert warc.look_up(index, spark.createDataFrame([("http://nowhere/",)], "url string")).collect() == []


def test_archive_of_no_pages_and_of_small_payloads(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert warc.archive_round_trip(pages.limit(0)).collect() == []
    assert {r.record_type for r in warc.archive_round_trip(pages, revisit_bytes=1000).collect()} == {"response"}


def _judged(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_equal_trying_each(spark, monkeypatch):
    urls = [None, "", "example.org/es/", "http://example.org/es/x", "http://EXAMPLE.org/en/12?q#f", "https://a.b.example.org/en/2", "http://notexample.org",
            "http://x.com/de/", "http://x.com/fr/a", "http://com/de/x", "http://x.com/DE/", "http://x.com?/de/", "ftp://x.net/a://b.com/de/", "http://org./",
            "http:///de/", "http://x.com/de/\nnext", "http://" + "a." * 5000 + "com/fr/" + "y" * 50_000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: tuple(r[1:]) for r in url_filter.judge_urls(spark, pages, URL_RULES).collect()}
    assert got == {i: _judged(u, URL_RULES) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(spark, pages.limit(0), URL_RULES).collect() == []
    assert {r.verdict for r in url_filter.judge_urls(spark, pages, []).collect()} == {"allow"}


def test_equal_digests_do_not_mix_rules_up(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: 7)
    file_of = lambda name: str(tmp_path / f"{name}.npy")
    url_filter.RuleTable.write([("block", "a.org", "/"), ("allow", "b.org", "/")], file_of)
    table = url_filter.RuleTable(file_of)
    assert [i if i < 0 else table.text(i) for i in table.find([b"b.org/", b"c.org/", b"a.org/"])] == [b"b.org/", -1, b"a.org/"]


def test_archives_keep_large_page_numbers_exact(spark):
    big = 2 ** 60
    rows = [(big + 1, "http://a.org/", "same"), (big + 3, "http://b.org/", "same"), (big + 5, "http://c.org/", "own"), (None, "http://d.org/", "none")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.url: (r.page_id, r.refers_to) for r in warc.archive_round_trip(pages).collect()}
    assert got == {"http://a.org/": (big + 1, big + 3), "http://b.org/": (big + 3, None), "http://c.org/": (big + 5, None), "http://d.org/": (None, None)}
