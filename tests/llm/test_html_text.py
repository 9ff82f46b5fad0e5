"""Main text of made-up pages."""

import random

from pyspark.sql import functions as F

from shelfshare.llm import html_text


def test_held_out_layouts():
    rng, model, right, total = random.Random(77), html_text.trained(), 0, 0
    for _ in range(100):
        page, labels = html_text._layout(rng)
        found = html_text.blocks(page)
        if len(found) == len(labels):
            right += sum((html_text.label([found], model)[0] > 0.5) == labels)
            total += len(labels)
    assert right / total > 0.98


def test_text_after_an_empty_drawing_is_kept():
    texts = lambda page: [text for _, text, _ in html_text.blocks(page)]
    assert texts("<p>One.</p><svg class='icon'/><p>Two.</p><svg><text>no</text></svg><p>Three.</p><svg /><p>Four.</p>") == ["One.", "Two.", "Three.", "Four."]
    assert texts("<script src='x'/>var a;</script><p>One.</p>") == ["One."]


def test_text_of_pages(spark):
    body = "<h1>A &amp; B</h1><p>Some <b>bold</b>\n text&nbsp;here.<p>More words in the second paragraph.<br>And a line.</p>"
    page = f"<!DOCTYPE html><html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/x'>Home</a></li></ul></nav><article>{body}</article><div class='comments'><p>Nice post, thanks!</p></div><footer>&copy; 2020</footer>"
    want = "A & B Some bold text here. More words in the second paragraph. And a line."
    rows = [(1, page), (2, page + "</body></html>"), (3, None), (4, ""), (5, "<nav><a href='/'>x</a></nav>"), (6, "<article>" + "<p>one more line.</p>" * 3000 + "</article>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = dict(pages.select("page_id", html_text.main_text(F.col("html"))).collect())
    assert [got[i] for i in range(1, 6)] == [want, want, "", "", ""]
    assert got[6] == " ".join(["one more line."] * 3000)


def test_stray_and_unpaired_quotes_stay_inside_their_tag():
    # Deliberately broken markup.
    for tag in ('<p class="a"">', "<p title=don't>", '<p class="a" ">', "<p '>", '<p class=a"b>', '<p title="x > y">', "<p title='it\"s'>", '<p title="open>'):
        found = html_text.blocks(f"<div>{tag}One two three.</p><p>Four.</p></div>")
        assert [text for _, text, _ in found] == ["One two three.", "Four."], tag
