"""Main text of small made-up pages, and the minimum cut against all labellings."""

from __future__ import annotations

import itertools
import random

from tallyline.llm.html_blocks import blocks
from tallyline.llm.main_text import extract_main_text, least_cut

SENTENCES = ["The river rose again last night and took the old bridge with it.", "Nobody was hurt.",
             "People who live near the bank had been told to leave days before, most of them did.", "More rain is on its way."]


def story(wrap: str = "p") -> str:
    return "".join(f"<{wrap}>{s}</{wrap}>" for s in SENTENCES)


MENU = "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport")) + "</ul>"
TEXT = " ".join(SENTENCES)
PAGES = {
    "marked up": (f"<html><head><title>T</title></head><body><header>Site name</header><nav>{MENU}</nav><main><h1>Flood</h1>{story()}</main>"
                  f"<aside>Read more</aside><footer>&copy; us</footer></body></html>", "Flood " + TEXT),
    "classes": (f'<body class="has-sidebar"><div id="topMenu">{MENU}</div><div class="post-content"><h2>Flood</h2>{story()}</div><div class="sidebar">{story()}</div>'
                f'<div class="cookie-notice"><p>We use cookies to make this site better for you.</p></div><div id="comments"><article><p>{SENTENCES[0]}</p></article></div>', "Flood " + TEXT),
    "inside the article": (f'<article><header><h1>Flood</h1></header>{story()}<div class="ad">Buy a boat today.</div><form><label>Mail</label><button>Send</button></form>'
                           f'<section class="comments"><p>{SENTENCES[2]}</p></section><p>End.</p></article>', f"Flood {TEXT} End."),
    "no hints": (f"<div>{MENU}</div><div>{story()}</div><div>{MENU}</div>", TEXT),
    "page in a form": (f"<form id=f><nav>{MENU}</nav><article>{story()}</article></form>", TEXT),
    "broken": ("<article><p><b>One<br><p>two &amp; th<i>ree</i> <!-- no --> &lt;four&gt; a < b<script>var p = '</p>';</script><li>five<li>six <style>p{}", "One two & three <four> a < b five six"),
    "open comment": ("<article><p>Kept.</p><!-- <p>Lost.</p>", "Kept."),
    "white space": ("<article><p> a\n\t b&nbsp;c </p>\n<p>\n</p><p>d</p></article>", "a b c d"),
    "nothing": ("<nav>Home</nav>", ""), "blank": (" ", ""), "empty": ("", ""), "missing": (None, ""),
}


def test_least_cut_equals_the_best_of_all_labellings():
    r = random.Random(1)
    for _ in range(300):
        n = r.randrange(1, 9)
        gains = [round(r.uniform(-2, 2), 2) for _ in range(n)]
        ties = [(i, j, round(r.uniform(0, 1.5), 2)) for i in range(n) for j in range(i + 1, n) if r.random() < 0.5]

        def cost(labels, gains=gains, ties=ties) -> float:
            return sum(abs(g) for g, x in zip(gains, labels, strict=True) if (g > 0) != x) + sum(w for i, j, w in ties if labels[i] != labels[j])

        assert abs(cost(least_cut(gains, ties)) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


def test_pages_lose_everything_but_their_main_text(spark):
    rows = [(name, html, 5, "x") for name, (html, _) in PAGES.items()] + [("again", PAGES["classes"][0], 5, "x")]
    pages = spark.createDataFrame(rows, "url string, html string, n_chars int, looks string")
    got = {r.url: r for r in extract_main_text(pages).collect()}
    assert {name: r.text for name, r in got.items()} == {name: text for name, (_, text) in PAGES.items()} | {"again": PAGES["classes"][1]}
    assert all(r.n_chars == len(r.text) and r.looks == "x" for r in got.values())
    assert extract_main_text(pages.limit(0)).count() == 0


def test_long_and_deep_pages_take_linear_time():
    assert len(blocks("<p>word" * 100_000)) == 100_000
    assert len(blocks("<div>" * 50_000 + "<ul>" + "<li>x" * 50_000)) == 50_000
    assert blocks("<!--" * 200_000) == [] and blocks('<a href="' * 100_000) == []
