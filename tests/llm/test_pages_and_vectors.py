"""Page and vector operators on small invented rows."""

import numpy as np

from shoreline.llm.main_text import extract_main_text, main_text
from shoreline.llm.url_filter import judge_urls
from shoreline.llm.vector_links import dual_walk, unit, vector_near_duplicates

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_urls(spark):
    cases = {
        "http://A.Example.com/en/1?q": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://casino.com/x": ("casino.com", "/x", "com/", "allow"),
        "https://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
        "https://x.net/es": ("x.net", "/es", None, "allow"),
        "https://casino.org/x": ("casino.org", "/x", None, "block"),
        "https://casinos.org/soundtracks": ("casinos.org", "/soundtracks", None, "allow"),
        "https://cheap.org/free-x": ("cheap.org", "/free-x", None, "block"),
        "https://cheap.org/cheap": ("cheap.org", "/cheap", None, "allow"),
        "x?u=http://B.com#://": ("b.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate([*cases, "", None])]
    got = {r.page_id: r[1:5] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), RULES).collect()}
    assert got == {i: cases[u] for i, u, _ in rows}


def test_main_text(spark):
    # Invented pages.
    menu = "<nav><ul>" + "<li><a href='/a'>Item</a></li>" * 8 + "</ul></nav>"
    article = "<article><h1>Title &amp; more</h1><p><b>First   paragraph,<br>long enough to count.<p>Short.</p><p>Last one.</article>"
    pages = [
        f"<html><head><title>T</title><script>var a='<p>';</script></head><body>{menu}<div class='ad'>Buy now</div>{article}"
        "<div id='comments'><p>A reader says a rather long thing about this.</p></div><footer>&copy; x</footer></body></html>",
        "", None, "<nav>only a menu</nav>", "plain text",
        "<body><div>" + "<a href='x'>link</a> " * 30 + "</div><div>" + "<p>A long paragraph of the story with many words in it.</p>" * 3 + "</div></body>",
        "<p>" + "word " * 200_000 + "</p>",
    ]
    rows = spark.createDataFrame([(i, "u", h, "x") for i, h in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(rows).collect()}
    story = "\n\n".join(["A long paragraph of the story with many words in it."] * 3)
    want = ["Title & more\n\nFirst paragraph, long enough to count.\n\nShort.\n\nLast one.", "", "", "", "plain text", story, ("word " * 200_000).strip()]
    assert [got[i].text for i in range(7)] == want
    assert [got[i].n_chars for i in range(7)] == [len(t) for t in want]


def test_main_text_keeps_short_parts_of_an_article():
    # Invented pages.
    long = "word " * 99 + "word."
    links = "<div>" + "<a href='x'>link</a> " * 30 + "</div>"
    inside = f"<h1>Title</h1><section><p>{long}</p></section><section><h2>Result</h2><p>It works.</p></section>" \
             "<table><tr><td>1</td><td>2</td></tr></table>"
    want = ["Title", long, "Result", "It works.", "1", "2"]
    for tag in ("article", "main"):
        assert main_text(f"<body>{links}<{tag}>{inside}</{tag}></body>").split("\n\n") == want
    parts = f"<div><p>{long}</p></div><div>Short.</div><div><p>{long}</p></div>"
    assert main_text(f"<body>{links}<div>{parts}</div></body>").split("\n\n") == [long, "Short.", long]


def test_main_text_goes_by_whole_class_names():
    # Invented pages.
    body = "Body text of the story, which is long enough to count as such."
    links = "<div>" + "<a href='x'>link</a> " * 30 + "</div>"
    pages = {
        f"<article class='post category-social'><p>{body}</article>": body,
        f"<article class='promo'><p>{body}</article>": body,
        f"{links}<div class='content has-sidebar'><p>{body}</div>": body,
        f"<main class='no-sidebar'><p>{body}</main>": body,
        f"<article><p>{body}<p class='share-price'>Up 3 %</article>": f"{body}\n\nUp 3 %",
        f"<article><p>{body}</article><div id='comments'><article><p>A reader says: {body}</article></div>": body,
        f"<article><p>{body * 2}</article><div><p>Read next: {body}</div>": body * 2,
        f"<form id='page'><main><p>{body}<form><p>Your name</form></main></form>": body,
        f"<main><p>{body}<div class='ad-box'>Buy now</div><div class='site-footer top'>Us</div></main>": body,
    }
    for html, want in pages.items():
        assert main_text(f"<body>{html}</body>") == want, html


def test_main_text_with_end_tags_left_out():
    # Invented pages.
    body = "Body text of the story, which is long enough to count as such."
    pages = {
        f"<article><p class='notice'>Updated<p>{body}</article>": body,
        f"<article><p class='notice'>Updated<div>{body}</div></article>": body,
        f"<article><ul><li class='ad'>Buy<li>{body}</ul></article>": body,
        f"<article><ul><li>{body}<ul><li class='ad'>Buy</ul><li>{body}</ul></article>": f"{body}\n\n{body}",
        f"<article><dl><dt class='promo'>Buy<dd>{body}</dl></article>": body,
        f"<article><table><tr class='ad'><td>Buy<tr><td class='ad'>Now<td>{body}</table></article>": body,
        f"<html><head><title>T</title><body><p>{body}": body,
        f"<article><div class='ad'><p>Buy<p>Now</div><p>{body}</article>": body,
    }
    assert {page: main_text(page) for page in pages} == pages


def clustered(rng):
    centres = unit(rng.normal(size=(6, 16)))
    near = [centres[k] + rng.normal(size=(n, 16)) * s for k, (n, s) in enumerate([(200, .01), (100, .05), (90, .1), (9, .01), (70, .12), (1, .1)])]
    return np.concatenate([*near, rng.normal(size=(300, 16))])


def brute(x, cosine):
    near = unit(x) @ unit(x).T >= cosine
    label = np.arange(len(x))
    while (new := np.where(near, label, len(x)).min(axis=1)).tolist() != label.tolist():
        label = new
    return near.sum(axis=1), label


def test_dual_walk():
    x = unit(clustered(np.random.default_rng(1)))
    x = x[np.random.default_rng(2).permutation(len(x))]
    n_links, label = brute(x, 0.9)
    one = np.ones(len(x), int)
    for right, left in ((None, x), (x[300:], x[:300])):
        count, found = dual_walk(left, right, one, 0.9)
        if right is None:
            assert (count == n_links).all() and (found == label).all()
        else:
            near = x @ x.T >= 0.9
            near[:300, :300] = near[300:, 300:] = False
            assert (count == near.sum(axis=1)).all()


def test_vectors(spark, monkeypatch):
    import shoreline.llm.vector_links as vector_links
    monkeypatch.setattr(vector_links, "ROWS_PER_PART", 150)
    x = clustered(np.random.default_rng(3)).astype(np.float32)
    x = np.concatenate([x, x[:5], x[:5]])
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, 0) for i, v in enumerate([*x.tolist(), *odd])]
    got = {r.vec_id: r[1:] for r in vector_near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")).collect()}
    n_links, label = brute(x.astype(float), 0.9)
    want = {i: (n - 1, c, c == i) for i, (n, c) in enumerate(zip(n_links.tolist(), label.tolist()))}
    n = len(x)
    want |= {n + i: (0, n + i, True) for i in range(6)} | {n + 6: (1, n + 6, True), n + 7: (1, n + 6, False)}
    assert got == want
    assert vector_near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
