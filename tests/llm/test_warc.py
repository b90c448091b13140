"""Derived records: links, digests, text, and their bytes in a WARC file."""

import gzip
import time
from html.parser import HTMLParser

from campusflow.llm.warc import derivatives, page_derivatives, page_parts, sha1, warc_members

PAGE = "<html><head><title>A &amp; B</title><script>x='</p>'</script></head><body><!-- no --><h1>Big</h1><p>One <b>two</b>\n3 &lt; 4<br>x</p><a href='/u'>link</a></body>"


def test_records_of_odd_pages(spark):
    rows = [(1, "http://a/", PAGE, "urn:uuid:1", "Server: s\r\nX: y", "k"), (2, None, None, None, None, "k"), (2, None, "", None, None, "k"), (None, "u", "<p" * 9, None, None, "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_id string, headers string, content string")
    got = derivatives(pages).collect()
    assert len(got) == 8 and derivatives(pages.limit(0)).count() == 0
    text, notes = sorted((r for r in got if r.page_id == 1), key=lambda r: r.record_type)
    assert text.content == "A & B\nBig\nOne two 3 < 4\nx\nlink"
    assert notes.content == "title: A & B\r\noutlink: /u\r\nsource-header: Server: s\r\nsource-header: X: y\r\n"
    assert text.refers_to == notes.refers_to == "urn:uuid:1" and text.payload_digest == sha1(PAGE.encode()) and text.block_digest == sha1(text.content.encode())
    members = {r.record_id: gzip.decompress(bytes(r.member)).decode() for r in warc_members(derivatives(pages), "2024-05-06T07:08:09Z").collect()}
    head, _, body = members[text.record_id].partition("\r\n\r\n")
    assert "WARC-Refers-To: <urn:uuid:1>" in head and "WARC-Date: 2024-05-06T07:08:09Z" in head and f"Content-Length: {len(text.content.encode())}" in head and body == text.content + "\r\n\r\n"


class Words(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hidden, self.words = 0, []

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style")

    def handle_endtag(self, tag):
        self.hidden -= tag in ("script", "style")

    def handle_data(self, data):
        self.words += [] if self.hidden else [data]


def test_every_page_has_the_text_that_a_parser_finds(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = {r.page_id: r.content for r in page_derivatives(spark, sf001).where("record_type = 'conversion'").collect()}
    assert got.keys() == pages.keys()
    for page_id, page in pages.items():
        parser = Words()
        parser.feed(page or "")
        parser.close()
        assert "".join(got[page_id].split()) == "".join("".join(parser.words).split())
    assert page_parts("a < b") == ("a < b", None, [])


def test_long_pages_left_open_take_seconds():
    # Made-up pages of two megabytes, none of whose markup is closed.
    for left_open in ("<a ", "<a href='", "<!--", "<title>", "<script>", "<a href=x "):
        begin = time.process_time()
        page_parts("x" + left_open * (2_000_000 // len(left_open)))
        assert time.process_time() - begin < 30
