"""All pages here are made up for the tests."""

from __future__ import annotations

import itertools
import random

from roadtally.llm.html import ASSUMED, FORM, MARKUP, UNKNOWN, Block, article_blocks, main_text, max_flow_side, train

SCHEMA = "page_id long, url string, html string, text string"
LONG = "This is a long sentence of the article, with enough words in it to look like ordinary prose to any reader who comes along."

MARKED = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{margin:0}}</style><script>var t="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p><b>First&nbsp;  part<br>goes on.<br><p>Short.
<div class="ad">Buy this now.</div><p>{LONG}</p><form><label>Your mail</label><input name=x><button>Send</button></form></article>
<aside>More to read.</aside><section id="comments"><article><p>{LONG}</p></article></section><footer>&copy; Site</footer>"""

UNMARKED = f"""<body><div><a href=a>Home</a></div><div><a href=b>News</a></div><div><a href=c>About us</a></div>
<div><div>{LONG}</div><div>Yes.</div><div>{LONG}</div><div>{LONG}</div></div>
<div><span><a href=d>Terms</a></span></div><div><a href=e>Contact</a></div></body>"""


def texts(spark, pages):
    table = spark.createDataFrame([(i, f"u{i}", html, "x") for i, html in enumerate(pages)], SCHEMA)
    return [r.text for r in main_text(table, train(table)).orderBy("page_id").collect()]


def test_article_is_separated_with_and_without_telling_markup(spark):
    marked, unmarked = texts(spark, [MARKED, UNMARKED])
    assert marked == f"A & B\n\nFirst part goes on.\n\nShort.\n\n{LONG}"
    assert unmarked == f"{LONG}\n\nYes.\n\n{LONG}\n\n{LONG}"


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "<main>Deep." + "<p>x" * 20_000
    pages = [None, "", "   ", "<br>", "<nav>Menu</nav>", "<main>Plain &lt;b&gt; text", "<main><p>One</b></div><p>two</main></main>", "<!-- <main>no</main>", deep]
    assert texts(spark, pages)[:8] == ["", "", "", "", "", "Plain <b> text", "One\n\ntwo", ""]
    assert texts(spark, [deep]) == ["\n\n".join(["Deep.", *["x"] * 20_000])]
    assert texts(spark, []) == []


def test_flow_gives_a_cheapest_labelling():
    draw = random.Random(2)
    for _ in range(200):
        n = draw.randint(1, 8)
        terminals = [draw.randint(-9, 9) for _ in range(n)]
        edges = [(draw.randrange(i), i, draw.randint(1, 6)) for i in range(1, n) for _ in range(draw.randint(0, 2))]

        def cost(side):
            alone = sum(max(t, 0) if i not in side else max(-t, 0) for i, t in enumerate(terminals))
            return alone + sum(c for a, b, c in edges if (a in side) != (b in side))

        least = min(cost(set(itertools.compress(range(n), kept))) for kept in itertools.product([0, 1], repeat=n))
        assert cost(max_flow_side(terminals, edges)) == least


def test_labelling_is_cheapest_over_all_blocks():
    draw = random.Random(4)
    weights = {f: round(draw.uniform(-3, 3), 3) for f in ASSUMED}
    for _ in range(150):
        blocks = [Block("x", draw.choice([UNKNOWN, UNKNOWN, FORM]), draw.randrange(3), (draw.choice(list(ASSUMED)),)) for _ in range(draw.randint(1, 9))]

        def cost(labels):
            says = [MARKUP[b.markup] + weights[b.features[0]] for b in blocks]
            alone = sum(max(s, 0) if not kept else max(-s, 0) for s, kept in zip(says, labels))
            cut = sum(0.5 for a, b in zip(labels, labels[1:]) if a != b)
            for parent in range(3):
                own = [kept for b, kept in zip(blocks, labels) if b.parent == parent]
                cut += sum(1.5 for a, b in zip(own, own[1:]) if a != b)
            return round(alone + cut, 6)

        assert cost(article_blocks(blocks, weights)) == min(map(cost, itertools.product([False, True], repeat=len(blocks))))
