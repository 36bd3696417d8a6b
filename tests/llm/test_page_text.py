"""Main texts of made-up pages whose article is known."""

import random
import time

from demandcast.llm import page_text

LONG = "A long, plain paragraph about the harbour, its lamps and those who light them. " * 4


def test_whole_article_of_marked_pages():
    story = f"<p>{LONG}</p>" * 3
    texts = " ".join([LONG.strip()] * 3)
    page = f"<main><h1>Title</h1><p>Short lead.</p><article>{story}</article></main>"
    assert page_text.main_text(page) == f"Title Short lead. {texts}"
    teaser = f"<article><h2>Another story</h2><p>{LONG}</p></article>"
    assert page_text.main_text(f"<main><article><h1>Title</h1>{story}</article>{teaser}</main>") == f"Title {texts}"
    own = f"<header>Site</header><article><header><h1>Title</h1></header>{story}<footer>Tags</footer></article>"
    assert page_text.main_text(own) == f"Title {texts}"
    assert page_text.main_text(f"<main><article>{story}</article><article><p>{LONG}</p></article></main>") == f"{texts} {LONG.strip()}"


def test_random_pages():
    rng = random.Random(2)
    furniture = ["<nav><a href=a>Menu</a></nav>", "<div class=ad>Buy, buy, buy</div>", "<aside><p>Read this, too</p></aside>", "<script>a='</p>'</script>",
                 "<form action=x><input><label>Name</label></form>", "<footer>Foot</footer>", "<div class='cookie notice'>We use cookies</div>",
                 "<div class=comments><p>A reader's remark, in passing.</p></div>", "</b></i></section>", "<!-- hidden -->"]
    blocks = [("<h2>Part &amp; parcel</h2>", "Part & parcel"), ("<ul><li>one<li> two</ul>", "one two"), ("<p>Short.", "Short."),
              (f"<p>{LONG}</p>", LONG.strip()), ("<pre>a\n  b</pre>", "a b"), ("<p>x <b>y</b>z<br>w</p>", "x yz w"), ("<blockquote>Said&nbsp;so</blockquote>", "Said so")]
    for _ in range(200):
        chosen = [(f"<p>{LONG}</p>", LONG.strip()), *rng.choices(blocks, k=rng.randint(0, 8))]
        rng.shuffle(chosen)
        inside = "".join(html + rng.choice(["", "", *furniture[1:4]]) for html, _ in chosen)
        around = ["".join(rng.choices(furniture, k=3)) for _ in range(2)]
        assert page_text.main_text(f"<html><body>{around[0]}<article>{inside}</article>{around[1]}</body></html>") == " ".join(t for _, t in chosen)


def test_broken_markup_takes_time_in_proportion():
    start = time.time()
    n = 50_000
    for html in ("<div>" * n + "</p>" * n, "<b>" * n + "<div>a</div>" * n, "</i>" * 2 * n, "<div>" * n + "<li>a" * n, "<p>a<b>" * n):
        page_text.main_text(html)
    assert time.time() - start < 30


def test_large_ids_beside_null(spark):
    big = (1 << 53) + 1
    pages = spark.createDataFrame([(big, "u", "<p>a"), (None, None, None)], "page_id long, url string, html string").coalesce(1)
    assert {(r.page_id, r.text, r.n_chars) for r in page_text.extract_text(pages).collect()} == {(big, "a", 1), (None, "", 0)}
