"""Pages, archives and threads.  All pages and messages are made up for the tests."""

import random
import time

from pyspark.sql import functions as F

from keyloom.llm import html_text, threads, warc

STORY = "A sentence of the story that is long enough to read. " * 4


def test_archives_store_equal_payloads_once(spark, scratch):
    big, tricky = "<p>ü</p>" * 200, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    rows = [(1, "u1", big), (2, "u2\r\nX: y", big), (3, None, tricky), (4, "u4", None), (5, "u5", "small"), (6, "u6", "small"), (7, "u7", big), (7, "u7", big)]
    folder = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(rows, "key long, url string, html string"), folder)
    records = warc.with_originals(warc.read_archives(spark, folder)).collect()
    assert sorted((r.key, r.payload_bytes) for r in records) == sorted((k, len((h or "").encode())) for k, _, h in rows)
    assert sorted((r.key, r.refers_to) for r in records if r.record_type == "revisit") == [(1, 7), (2, 7), (7, 7)]
    assert {r.key: r.payload for r in records if r.record_type == "response"}[3].decode() == tricky


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = f"""<html><head><title>T</title></head><body><nav><a href=1>Menu</a></nav><div class="cookie-notice">{STORY}</div>
      <article><h1>Head &amp; line</h1><p>{STORY}<p>Short.<aside>{STORY}</aside><ul><li>One <b>point</b></ul><p>{STORY}</p></article>
      <section id="comments"><p>{STORY}</p></section><form><p>{STORY}</p></form><footer>&copy; us</footer><script>x = "</p>"</script></body>"""
    story = STORY.strip()
    assert html_text.main_text(page) == "\n\n".join(["Head & line", story, "Short.", "One point", story])
    rows = html_text.extract_main_text(spark.createDataFrame([(None,), ("",), ("<p",), ("plain",)], "html string")).collect()
    assert [r.text for r in rows] == ["", "", "", "plain"]


def test_names_of_wrappers_do_not_lose_the_article():
    story = STORY.strip()
    side = f'<div class="sidebar"><p>{STORY}</p></div><div id="footer"><p>About us</p></div>'
    for name in ("content has-sidebar", "no-sidebar", "page-with-comments"):
        article = f'<article><div class="entry-header"><h1>Headline</h1></div><p>{STORY}</p><p>{STORY}</p><div class="share">Share this</div></article>'
        assert html_text.main_text(f'<body><div class="{name}">{article}{side}</div></body>') == f"Headline\n\n{story}\n\n{story}"
        plain = f"<h1>Headline</h1>{f'<p>{STORY}</p>' * 8}"
        assert html_text.main_text(f'<body><div class="{name}">{plain}{side}</div></body>') == "\n\n".join(["Headline", *[story] * 8])


def test_short_and_linked_parts_of_an_article_stay():
    short = "<h1>Title</h1><p>The council voted on Monday.</p><p>Work starts in May.</p>"
    menu = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
    text = "Title\n\nThe council voted on Monday.\n\nWork starts in May."
    assert html_text.main_text(f"<body>{short}</body>") == text
    assert html_text.main_text(f"<body>{menu}{short}<footer>Contact</footer></body>") == text
    points = "".join(f'<li><a href="#{i}">Point {i}</a>' for i in range(5))
    kept = html_text.main_text(f"<article><p>{STORY}</p><ul>{points}</ul><p>{STORY}</p></article>")
    assert kept.split("\n\n")[1:-1] == [f"Point {i}" for i in range(5)]


def test_long_and_deep_pages_take_time_in_proportion():
    r = random.Random(3)
    body = "".join(f"<p>{'word ' * r.randint(1, 30)}{'<a>link</a> ' * r.randint(0, 20)}</p>" for _ in range(20_000))
    deep = '<div class="ad">' * 20_000 + "</b>" * 20_000
    start = time.process_time()
    assert html_text.main_text(body) and html_text.main_text(deep) == ""
    assert time.process_time() - start < 30


def test_minimum_cut_equals_trying_all_labels():
    scores, edges = [2.0, -0.5, -0.4, 1.0, -3.0, 0.2], [(0, 1, 0.7), (1, 2, 0.6), (2, 3, 0.7), (3, 4, 1.0), (4, 5, 0.9), (0, 3, 0.5)]

    def cost(kept):
        wrong = sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k)
        return wrong + sum(w for a, b, w in edges if kept[a] != kept[b])

    best = min(cost([bool(n >> i & 1) for i in range(6)]) for n in range(64))
    assert abs(cost(html_text.minimum_cut(scores, edges)) - best) < 1e-9


def test_replies_form_threads(spark):
    rows = [
        (1, 1, "How do I sort a table?\nIt is large."),
        (2, 2, "By its key.\n\nOn Monday, Ann wrote:\n> How do I sort a table?\n> It is large."),
        (3, 3, "> By its key.\n>> How do I sort a table?\n>> It is large.\nThanks!"),
        (4, 4, "> It is  LARGE.\nHow large?"),
        (5, 5, None),
        (6, 6, "> Nobody wrote this.\nAlone."),
    ]
    found = threads.link_replies(spark.createDataFrame(rows, "message_id long, sent long, text string")).orderBy("message_id").collect()
    assert [(r.parent_id, r.thread_id, r.position) for r in found] == [(None, 1, 0), (1, 1, 1), (2, 1, 2), (1, 1, 1), (None, 5, 0), (None, 6, 0)]
    assert [r.own_text for r in found] == [rows[0][2], "By its key.", "Thanks!", "How large?", "", "Alone."]


def test_parent_has_most_quoted_lines(spark):
    rows = [
        (1, 1, "Hello all\nBest regards\nAnn"),
        (2, 2, "Hi Bob\nMeet at noon?\nBest regards\nAnn"),
        (3, 3, "Yes.\n> Meet at noon?\n> Best regards\n> Ann"),
        (4, 4, "Lunch or dinner?\nTell me."),
        (5, 5, "Yes.\nSure.\n> Lunch or dinner?"),
        (6, 6, "Fine.\n> Yes.\n>> Lunch or dinner?"),
        (7, 7, "Who?\n> Best regards\n> Ann"),
        (8, 8, "Meet at noon?\nNever written before"),
        (9, 9, "No.\n> Hi Bob\n> Best regards\n> Ann\n> Never written before"),
    ]
    found = threads.link_replies(spark.createDataFrame(rows, "message_id long, sent long, text string")).orderBy("message_id").collect()
    assert [r.parent_id for r in found] == [None, None, 2, None, 4, 5, 1, None, 2]
