"""Archives, main texts and nearest neighbours on small made-up rows."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from murmuration.llm import main_text, nearest, warc
from murmuration.session import scratch_dir

ARTICLE = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">Cookies</div>
<div class="story{n}"><h2>Title {n}</h2><p>One  two<br>three &amp; four.<p>More <b>text</b> here, and then some.<div class="ad">Buy</div></div>
<div id="comments"><p>A reader says a lot more than the whole article does, again and again and again.</p></div><footer>f</footer></body></html>"""


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 30
    rows = [(3, "http://a.example/x y", big), (1, None, big), (2, "u", "small"), (5, "u", "small"), (4, "u", None), (6, "u", big + "!"), (1, "z", big), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = scratch_dir(spark, "archives")
    archives = warc.write_archives(pages, folder)
    found = warc.read_archives(archives, folder).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in found) == sorted((i or 0, len((h or "").encode()), digest(h)) for i, _, h in rows)
    assert sorted((r.page_id or 0, r.refers_to) for r in found if r.record_type == "revisit") == [(0, 1), (1, 1), (3, 1)]
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder), folder).count() == 0


def test_main_text_follows_the_host(spark):
    rows = [(i, "https://www.a.example/p", ARTICLE.format(n=i)) for i in range(5)] + [(10, None, None), (11, "x", ""), (12, "http://b.example", "just text")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i}\n\nOne two three & four.\n\nMore text here, and then some." for i in range(5)}, 10: "", 11: "", 12: "just text"}


def test_main_text_keeps_layout_and_drops_furniture():
    story = "".join(f"<p>Sentence {i} of the story says something new.</p>" for i in range(9))
    text = "\n\n".join(["Title", *(f"Sentence {i} of the story says something new." for i in range(9))])
    side = '<div class="sidebar"><p>Other things to read here.</p></div><div class="ads"><p>Buy this now.</p></div>'
    replies = '<div id="comments"><ol><li class="comment"><article class="comment-body"><p>' + "I disagree with this. " * 90 + "</p></article></li></ol></div>"
    for article in (f"<article><h1>Title</h1>{story}</article>", f'<div class="post"><h1>Title</h1>{story}</div>'):
        for around in ("content-sidebar-wrap", "has-sidebar", "no-ads", "page with-comments", "story"):
            for inner in ("main-banner-area", "plain"):
                html = f'<body><div class="{around}"><div class="{inner}">{article}{side}</div>{replies}</div></body>'
                assert main_text.PageReader(html).at(None) == text, (article[:20], around, inner)


def test_main_text_has_title_and_lead():
    story = "".join(f"<p>Sentence {i} of the story says something new.</p>" for i in range(19))
    text = "\n\n".join(["Title", "The lead.", *(f"Sentence {i} of the story says something new." for i in range(19))])
    post = f'<div class="post"><h1>Title</h1><div class="share">Share</div><p>The lead.</p><div class="body">{story}</div><div class="post-footer">f</div></div>'
    links = "<ul>" + '<li><a href="/x">Another page</a></li>' * 4 + "</ul>"
    for page in (f"<nav>n</nav><p>Site</p>{post}", f'<div class="top">{links}</div>{post}', post, f"<main><h1>Title</h1><p>The lead.</p><article>{story}</article></main><footer>f</footer>"):
        assert main_text.PageReader(f"<html><body>{page}</body></html>").at(None) == text, page[:40]


def test_main_text_reads_every_template_of_a_host(spark):
    story = "".join(f"<p>Sentence {i} of the story says something new.</p>" for i in range(9))
    text = "\n\n".join(f"Sentence {i} of the story says something new." for i in range(9))
    usual = f'<body><nav>n</nav><div class="a">{story}</div><div class="b"><p>Short note.</p></div></body>'
    other = f'<body><nav>n</nav><div class="a"><p>Only a teaser.</p></div><div class="{{}}">{story}</div></body>'
    # Two pages in 43 share a template, one has its own.
    pages = [(i, "http://a.example/", usual) for i in range(40)] + [(i, "http://a.example/", other.format("b" if i < 42 else "c")) for i in range(40, 43)]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(43), text)


def test_nearest_neighbours_reach_most_true_ones(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[700:900] = vectors[0]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in nearest.nearest(data, F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1500, 50))
    right = 0
    for q, near in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        right += len(set(near) & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert right >= 0.9 * 10 * len(found)
    assert nearest.nearest(data.limit(0), F.lit(True)).count() == 0


def test_an_article_in_two_containers_comes_back_whole_on_a_host_with_another_template(spark):
    prose = lambda n, part: "".join(f"<p>Paragraph {part}{i} of an article with enough prose to count as such.</p>" for i in range(n))
    usual = f"<body><div class=wrap><div class=post><div class=body>{prose(6, 'a')}</div></div></div></body>"
    split = usual.replace("</div></div></div>", f"</div><div class=more>{prose(4, 'b')}</div></div></div>")
    linked = split.replace("</div></div></div>", "</div><ul><li><a href=x>Something else to read</a></li></ul></div></div>")
    pages = [(i, "http://example.org/x", usual) for i in range(40)] + [(48, "http://example.org/y", split), (49, "http://example.org/z", linked)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found[0].count("Paragraph") == 6
    assert found[48].count("Paragraph") == found[49].count("Paragraph") == 10
    assert "else to read" not in found[49]


def test_deeply_nested_pages_stay_small():
    tracemalloc.start()
    reader = main_text.PageReader("<div class=abc>" * 30_000 + "<p>Some prose at the bottom of it all.</p>")
    assert reader.at([reader.best().path]) == "Some prose at the bottom of it all."
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
