import base64
import hashlib
import time
from unittest import mock

import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from shopfloor.llm import page_text
from shopfloor.llm.page_text import extract_main_text, nearest_pages, page_lines, shared_lines
from shopfloor.llm.web_archive import arrow_address, read_records, seek_table, write_bundles


def test_shared_lines_are_a_longest_common_subsequence():
    assert shared_lines([1, 2, 3, 4, 5], [1, 9, 3, 2, 5]) in ({0, 1, 4}, {0, 2, 4})
    assert shared_lines([1, 1, 2], [1, 2, 2]) in ({0, 2}, {1, 2})
    assert shared_lines([], [1]) == set()


def _page(body, marked=True):
    tag = "article" if marked else "div"
    return (f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><div>Site slogan</div><{tag}><h1>Head</h1>"
            f"<p>{body}</p></{tag}><div class='comments'>Nice!</div><div>Contact us</div><script>x('<p>')</script>")


def test_text_without_surroundings(spark):
    rows = [(1, "http://a.org/x/1", _page("One &amp; <b>two</b>\n  three", False)), (2, "http://a.org/x/2", _page("Four", False)),
            (3, "http://a.org/x/3", _page("Five")), (4, None, None), (4, None, None), (5, "http://b.org/", "plain"), (None, "http://b.org/z", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id or 0, r.text) for r in extract_main_text(pages).collect())
    assert found == [(0, ""), (1, "One & two three"), (2, "Four"), (3, "Head\nFive"), (4, ""), (4, ""), (5, "plain")]
    assert nearest_pages(pages.limit(0)).count() == 0


def _lines(html):
    return [line for _, line in page_lines(html)]


def test_names_of_surroundings_do_not_drop_the_article():
    for start, end in (("<div class='elementor-widget-container'>", "</div>"), ("<article class='post has-sidebar'>", "</article>"),
                       ("<div class='content right-sidebar'>", "</div>"), ("<div class='sidebar'><article>", "</article></div>"),
                       ("<article class='notice'>", "</article>")):
        assert _lines(f"<body><nav>Home</nav>{start}<p>Text <span class='ad'>Buy</span> here</p>{end}<div class='ad'>Buy</div>") == ["Text here"]
    assert _lines("<main><article>Text</article><div class='comments'><article>Nice!</article></div></main>") == ["Text"]


def test_end_tags_can_be_left_out():
    assert _lines("<html><head><title>t</title><noscript><img></noscript><style>p {}</style><body><p>One<p>Two") == ["One", "Two"]
    assert _lines("<head><meta charset='utf-8'><title>t</title><p>One</p>") == ["One"]
    assert _lines("<head><title>t</title>One") == ["One"]
    assert _lines("<div><p class='notice'>Old<p>One<p class='notice'>Old<ul><li class='menu'>Home<li>Two</ul></div>") == ["One", "Two"]
    assert _lines("<dl><dt class='ad'>Buy<dd>One</dl><table><tr class='ad'><td>Buy<tr><td class='ad'>Buy<td>Two</table>") == ["One", "Two"]
    assert _lines("<ul><li>One<ul><li class='ad'>Buy</ul>Two<li>Three</ul>") == ["One", "Two", "Three"]


def test_forms_go_unless_they_hold_the_page():
    search = "<form><input>Search</form>"
    assert _lines(f"<body><form id='aspnetForm'>{search}<nav>Home</nav><article><p>Text</p>{search}</article></form></body>") == ["Text"]
    assert _lines(f"<body><form><h1>Head</h1><p>Text</p></form></body>") == ["Head", "Text"]
    assert _lines(f"<body><p>Text</p><form><p>Your name</p></form></body>") == ["Text"]
    assert _lines(f"<body>{search}</body>") == []


def test_broken_declarations_and_comments_are_left_out():
    assert _lines("<p>One<![foo[x]]>Two</p><![CDATA[x]]><p>Three<!-- rest <p>x</p>") == ["OneTwo", "Three"]
    assert _lines("<p>One</p><!-- <p>x</p> --><p>Two</p><![if !IE]><p>Three</p><![endif]><!DOCTYPE") == ["One", "Two", "Three"]
    assert _lines("<p>One</p><![") == ["One"]


def test_large_pages_take_seconds():
    started = time.perf_counter()
    assert len(shared_lines([1] * 50_000, [1] * 49_999)) == 49_999
    assert len(_lines("<div>x" * 20_000 + "<p>y" * 20_000)) == 40_000
    assert time.perf_counter() - started < 30


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25))
def test_shared_lines_match_a_plain_table(own, other):
    sizes = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
    for i, a in enumerate(own):
        for j, b in enumerate(other):
            sizes[i + 1][j + 1] = sizes[i][j] + 1 if a == b else max(sizes[i][j + 1], sizes[i + 1][j])
    with mock.patch.object(page_text, "_KEPT_EVERY", 4):
        found = sorted(shared_lines(own, other))
    assert len(found) == sizes[-1][-1]
    rest = iter(other)
    assert all(own[at] in rest for at in found)


def test_neighbouring_copies_keep_their_article(spark):
    def page(*lines):
        return "<body><div>Slogan</div>" + "".join(f"<p>{line}</p>" for line in lines) + "<div>Contact</div>"
    rows = [(1, "http://a.org/a", page("One", "Two", "Three")), (2, "http://a.org/a-print", page("One", "Two", "Three!")),
            (3, "http://a.org/b", page("Other")), (4, "http://b.org/a", page("Alone")), (5, "http://b.org/b", page("Second"))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "1 AS page_key", "2 AS host")
    found = extract_main_text(table)
    assert found.columns == ["page_id", "url", "html", "page_key", "host", "text"]
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "One\nTwo\nThree", 2: "One\nTwo\nThree!", 3: "Other", 4: "Slogan\nAlone\nContact", 5: "Slogan\nSecond\nContact"}


def test_archive_round_trip(spark, scratch):
    rows = [(7, "http://a.org/1", "same"), (3, None, "same"), (9, "http://a.org/2", "é" * 10), (4, "u", None), (5, "u", ""), (4, "u", None)]
    index = write_bundles(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), scratch)
    found = sorted(read_records(index).collect(), key=lambda r: r.page_id)
    assert [(r.page_id, r.record_type, r.refers_to) for r in found] == [
        (3, "response", None), (4, "response", None), (4, "response", None), (5, "revisit", 4), (7, "revisit", 3), (9, "response", None)]
    payload = ("é" * 10).encode()
    assert (found[-1].payload_bytes, bytes(found[-1].payload)) == (20, payload)
    assert found[-1].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    for bundle in {r.bundle for r in index.collect()}:
        data = fs.FileSystem.from_uri(bundle)[0].open_input_file(bundle).read()
        frames = {(r.frame_start, r.frame_bytes) for r in index.where(f"bundle = '{bundle}'").collect()}
        assert set(seek_table(data)) == frames
        whole = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        assert whole.startswith(b"WARC/1.1")


def test_bundles_can_lie_in_any_folder_that_spark_names():
    assert [arrow_address(f"{scheme}://pages/a.warc.zst") for scheme in ("s3a", "s3n", "s3", "hdfs")] == [
        f"{scheme}://pages/a.warc.zst" for scheme in ("s3", "s3", "s3", "hdfs")]
