"""Page extraction and revisit resolution."""

import datetime
import random

from sentiflow.llm import page_text, revisits

# A page made up for the test.
PAGE = """<html><body class="has-sidebar"><header class="site-header"><a href=/>Home</a></header>
<div class="cookie-notice"><p>We use cookies to make this site better for all who visit it.</p></div>
<script>if (a < b) { document.write("<p>script</p>") }</script><form id=page>
<div id="content"><h2>Title</h2><p>First &amp; long   paragraph of the story, with <a href=x>a link</a> too.
<p>Short.<ul><li>one<li>two</ul><div class="share">Share this</div></div></form>
<aside><p>Other stories that you may want to read on another day, also long.</p></aside>
<section id="comments"><article><p>I disagree with this long article, said a reader.</p></article></section>
<footer>&copy; 2020</footer>"""


def test_main_text_leaves_boilerplate_out(spark):
    want = "Title\nFirst & long paragraph of the story, with a link too.\nShort.\none\ntwo"
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", None), (3, "u", "", None), (4, "u", "a < b <", "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in page_text.page_texts(frame).orderBy("page_id").collect()]
    assert got[0] == (1, want, len(want))
    assert got[1:4] == [(2, "", 0), (3, "", 0), (3, "", 0)]
    assert page_text.page_texts(frame.limit(0)).count() == 0


def test_text_outweighs_names_and_shapes():
    # Pages made up for the test.
    prose = "A sentence of the story that goes on for quite a while, so that it reads like prose to all who see it."
    paragraphs = "\n".join([prose] * 8)
    assert page_text.main_text(f'<div class="post category-legal"><p>{prose}<p>Short</div>') == f"{prose}\nShort"
    assert page_text.main_text(f"<p>{prose}<ul><li>Salt<li>Oil</ul><p>{prose}") == f"{prose}\nSalt\nOil\n{prose}"
    assert page_text.main_text(f"<p>{prose} So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.") == f"{prose} So x=2."
    assert page_text.main_text(f'<p>{prose} <img alt="a 5" screen">More.</p><p id="b">{prose}') == f"{prose} More.\n{prose}"
    assert page_text.main_text(f'<p>{prose} <span class="advert">Buy <span>it</span> now</span> More.') == f"{prose} More."
    assert page_text.main_text(f'<p>{prose}<a class="ad"><div>Buy <b>it</b></div></a><p>{prose}') == f"{prose}\n{prose}"
    # A notice goes by its name, but a whole page of prose under the same name stays.
    assert page_text.main_text(f'<p>{prose}<div class="legal"><p>{prose}</div>') == prose
    legal = '<div class="legal">' + "".join(f"<p>{prose}" for _ in range(8)) + "</div>"
    assert page_text.main_text(legal) == paragraphs
    assert page_text.main_text(f"<article><p>{prose}</article>{legal}") == prose
    # The cut overrules a line that looks like boilerplate alone.
    line = page_text.blocks_of("<div>By the sea</div>")
    assert page_text.costs(line[0])[0] < page_text.costs(line[0])[1]
    assert page_text.main_text("<div>By the sea</div>") == ""
    assert page_text.main_text(f"<div>{prose}</div><div>By the sea</div><div>{prose}</div>").count("\n") == 2
    assert page_text.main_text("<p>" + "word " * 300_000).count(" ") == 299_999


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randint(1, 8)
        sources, sinks = ([rng.randint(0, 6) for _ in range(n)] for _ in range(2))
        edges = [(a, b, rng.randint(1, 4)) for a in range(n) for b in range(a) if rng.random() < 0.4]

        def cost(kept):
            return (sum(w for w, k in zip(sources, kept) if not k) + sum(w for w, k in zip(sinks, kept) if k)
                    + sum(w for a, b, w in edges if kept[a] != kept[b]))
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(page_text.cut(sources, sinks, edges)) == best


def test_revisits_find_the_latest_earlier_response(spark):
    rng, rows, at = random.Random(2), [], datetime.datetime(2026, 5, 1)
    for i in range(300):
        kind = rng.choice(["response", "revisit"])
        url = rng.choice(["http://www.a.invalid/x/?utm_source=f#t", "https://a.invalid:443/x", "http://b.invalid", None])
        rows.append((i, url, at + datetime.timedelta(seconds=rng.randrange(200)), kind, rng.choice(["p", "q", None]), None,
                     None, {"etag": str(i), "content-type": str(i), "x": str(i)}))
    frame = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, kind string, etag string, "
                                        "last_modified string, payload_digest string, headers map<string,string>")
    got = {r.record_id: (r.response_id, r.outcome, r.headers) for r in revisits.resolve_revisits(frame).collect()}
    site = lambda url: url and url.split("//")[1][:13].removeprefix("www.")[:1]
    for i, url, time, kind, etag, _, _, _ in rows:
        if kind == "revisit":
            earlier = [r for r in rows if r[3] == "response" and url and site(r[1]) == site(url) and (r[2], r[0]) < (time, i)]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            outcome = "no response" if last is None else "resolved" if etag and etag == last[4] else "changed"
            headers = {"etag": str(i), "x": str(i), "content-type": str(last[0])} if outcome == "resolved" else None
            assert got.pop(i) == (last and last[0], outcome, headers)
    assert not got
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0


def test_revisits_compare_validators_in_order(spark):
    at = datetime.datetime(2026, 5, 1)
    rows, want = [], {}
    # Validators of the response and of the revisit: entity tag, modification time, payload digest.
    cases = [(('"x"', "1", None), ('W/"x"', "2", None), "resolved"), (('"x"', "1", None), ('"y"', "1", None), "changed"),
             (('"x"', "1", None), (None, "1", None), "resolved"), (('"x"', None, "d"), ('"y"', None, "d"), "resolved"),
             (('"x"', None, None), (None, "1", None), "changed")]
    for i, (old, new, outcome) in enumerate(cases):
        rows += [(2 * i, f"http://a.invalid/{i}", at, "response", *old, {"ETag": "1", "Content-Type": "t", "Vary": "a"}),
                 (2 * i + 1, f"http://a.invalid/{i}", at, "revisit", *new,
                  {"X-A": "1", "x-a": "2", "etag": "2", "content-type": "u"})]
        want[2 * i + 1] = (outcome, {"x-a": "1, 2", "etag": "2", "content-type": "t", "vary": "a"}
                           if outcome == "resolved" else None)
    rows.append((99, "http://a.invalid/0", None, "revisit", '"x"', None, None, None))
    want[99] = ("no response", None)
    frame = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, kind string, etag string, "
                                        "last_modified string, payload_digest string, headers map<string,string>")
    assert {r.record_id: (r.outcome, r.headers) for r in revisits.resolve_revisits(frame).collect()} == want
