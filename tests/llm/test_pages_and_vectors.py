"""Main text, URL rules, personal data and nearest vectors.

All pages, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytally.llm import jobs, main_text, nearest, personal_data, url_rules

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><p>Site name and motto</p></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="ad">Buy <div>this</div> now</div><article><header><h1>A &amp; B&nbsp; title</h1></header>
<p>First <b>part</b>,<br>with a <a href=x>link</a>.<p class=x>Second &copy; part
 goes on.</p><div class="newsletter-form"><form>Mail <input> please</form></div><ul><li>one</li><li>two</ul>
<p>End.</p></article><div id="comments"><p>I disagree with all of it, every word.</p></div>
<aside>More</aside><footer>&copy; us, 2026</footer></body></html>"""


def test_article_text_is_whole():
    assert main_text.main_text(PAGE) == "A & B title\nFirst part, with a link.\nSecond © part goes on.\none\ntwo\nEnd."


def test_pages_without_named_parts():
    links = "".join(f"<div><a href='/{k}'>Section {k}</a></div>" for k in range(8))
    text = "".join(f"<div>{'A sentence of the story. ' * 5}</div>" for _ in range(4))
    assert main_text.main_text(f"{links}{text}{links}<div>Imprint</div>") == "\n".join([" ".join(["A sentence of the story."] * 5)] * 4)


@pytest.mark.parametrize(
    "wrapper",
    [
        'class="overflow-hidden"', "aria-hidden=false", 'data-id="ad" data-state="hidden"', 'class="page-with-sidebar"', 'class="content-sidebar-wrap"',
        'class="sidebar-container"', 'id="social-wrapper"', 'role="banner"', "class='related-box'",
    ],
)
def test_wrappers_keep_their_article(wrapper):
    story = "A sentence of the story. " * 5
    for part in ("article", "main"):
        page = f'<div {wrapper}><{part}><p>{story}</p></{part}></div><div id="comments"><article><p>{"I disagree. " * 9}</p></article></div>'
        assert main_text.main_text(page) == story.strip()


def test_wrappers_without_named_parts_keep_their_text():
    for wrapper in ("overflow-hidden", "page-with-sidebar", "content-sidebar-wrap"):
        assert main_text.main_text(f'<div class="{wrapper}"><p>The story.</p></div>') == "The story."


def test_links_of_an_article_are_kept():
    links = "".join(f"<div><a href='/{k}'>Section {k}</a></div>" for k in range(8))
    items = [f"Source {k}" for k in range(6)]
    parts = [f"<h1><a href='/'>Title</a></h1><p>{'The story. ' * 9}</p><ul>", *(f"<li><a href='/{i}'>{i}</a></li>" for i in items), "</ul><p>The end.</p><p><a href='/2'>Part two</a></p>"]
    for part in ("article", "main"):
        page = f"{links}<{part}>{''.join(parts)}</{part}>{links}"
        assert main_text.main_text(page).split("\n") == ["Title", " ".join(["The story."] * 9), *items, "The end.", "Part two"]


def test_comments_are_left_out_though_they_are_articles():
    comments = '<div id="comments"><article><p>I disagree with all of it.</p></article></div>'
    assert main_text.main_text(f"<div>{'The story. ' * 9}</div>{comments}") == " ".join(["The story."] * 9)


def test_hidden_elements_are_left_out():
    for hidden in ("hidden", 'hidden=""', "HIDDEN=hidden", 'style="color:red; display: none"'):
        assert main_text.main_text(f"<p>The story.</p><div {hidden}><article>Not shown.</article></div>") == "The story."


@pytest.mark.parametrize("html", [None, "", " ", "<", "<p", "<!-- open <p>x</p>", "<script>x", "</p></div>", "<nav>x</nav>"])
def test_odd_pages(html):
    assert main_text.main_text(html) in ("", "<", "<p")


def test_main_text_frame(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "old"), (1, "u", PAGE, "old"), (2, None, None, None), (None, "", "<p>" + "x y " * 200_000, "")], "page_id long, url string, html string, text string")
    got = main_text.extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(r.n_chars for r in got.collect())[0] == 0 and got.where("n_chars = 799999").count() == 1
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def brute_rule(url: str | None, rules) -> tuple:
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return url, host, path, rule, verdict


def test_url_rules_equal_brute_force(spark):
    urls = [
        "http://a.example.org/es/x", "https://EXAMPLE.ORG/en/12?q=/es/", "http://notexample.org/es/", "x://com/de/", "http://b.com/fr/a#b://c",
        "http://b.com/de", "http://b.com/de/", "http://org", "http://org/", "no scheme/com/de/", "", None, "://", "a://b://com/de/", "http://x.com\n/de/",
        "http://user@www.com:80/de/", "http://É.com/de/é", "http://" + "a." * 3000 + "com/de/" + "x" * 100_000,
    ]
    pages = spark.createDataFrame([(u, "old") for u in [*urls, urls[0]]], "url string, verdict string")
    got = [tuple(r) for r in url_rules.judge_urls(pages, jobs.URL_RULES).select("url", "host", "path", "rule", "verdict").collect()]
    assert got == [brute_rule(u, jobs.URL_RULES) for u in [*urls, urls[0]]]
    assert url_rules.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}


def brute_spans(text: str) -> list[str]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_personal_data_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    fixed = [
        "a@b.c..d@e.f", "x.y+z@mail-1.example.com. é 🙂 q@w.e-r.t-", "a@b@c.d e@.f g@h.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3",
        "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 11111111 4111111111111111 0", "+1 (017) 555-7713 +1+49 30 1234567 +123 ++12345678.",
        "", None, "a" * 20_000, "1 " * 3000, "1.2.3.4 " * 500, "4111111111111111\n4111111111111111",
    ]
    texts = [*fixed, *("".join(rng.choice(list("0123456789.@+- ()ab1é\n"), 120)) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    found = personal_data.find_personal_data(docs)
    got = dict(found.select("doc_id", personal_data.span_list(F.col("found"), personal_data.BASE_KINDS)).collect())
    for i, text in enumerate(texts):
        assert got[i] == ",".join(brute_spans(text or "")), text
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_weak_personal_data_needs_checks_and_context(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00 please", "IBAN DE88 3704 0044 0532 0130 00", "call (555) 123-4567 now", "part (555) 123-4567 is new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).select("doc_id", personal_data.span_list(F.col("found"), ("iban", "national_phone")))
    assert dict(found.collect()) == {0: "iban:5:32", 1: "", 2: "national_phone:5:19", 3: ""}


def test_ibans_end_before_what_follows(spark):
    # Sample numbers from the IBAN format's documentation, no real accounts.
    ibans = [
        "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874",
        "SE45 5000 0000 0583 9825 7466", "NO93 8601 1117 947", "KZ86 125K ZT50 0410 0100", "DE89 3704 0044 0532 0130 00",
    ]
    texts, want = [], []
    for iban in (*ibans, *(i.replace(" ", "") for i in ibans)):
        for behind in ("", ".", " BIC", " BIC X", " 2026 EUR", " BANK", " BANKING", " BIC code", " 1234 5678 AB", "\n12"):
            texts.append(f"é🙂 to {iban}{behind}")
            want.append(f"iban:6:{6 + len(iban)}")
    texts.append(" ".join(ibans))
    starts = [sum(len(i) + 1 for i in ibans[:k]) for k in range(len(ibans))]
    want.append(",".join(f"iban:{a}:{a + len(i)}" for a, i in zip(starts, ibans, strict=True)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(personal_data.find_personal_data(docs).select("doc_id", personal_data.span_list(F.col("found"), ("iban",))).collect())
    assert [(t, got[k]) for k, t in enumerate(texts)] == list(zip(texts, want, strict=True))


def brute_nearest(vectors: dict[int, np.ndarray], k: int) -> dict[int, list]:
    out = {}
    for q in (i for i in vectors if i % 50 == 0):
        a = vectors[q]
        near = [(-float(a @ b / np.sqrt((a @ a) * (b @ b))), i) for i, b in vectors.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in near)[:k]]
    return out


def test_nearest_vectors_have_high_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 400)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 30)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(40, 24))
    made = {i: (centres[i % 40] + rng.normal(scale=0.6, size=24)).astype(np.float32).astype(float) for i in range(3000)}
    made |= {i: made[7] for i in range(3000, 3900)}
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0, None]), (5200, [float("inf")] + [0.0] * 23), (5250, []), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in made.items()] + odd + [(0, made[0].tolist())]
    got: dict = {}
    for r in nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_nearest(made, 5)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    assert got[3000] == [(i, pytest.approx(1.0)) for i in (7, 3001, 3002, 3003, 3004)]


def test_few_vectors_give_all_others(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0]), (50, [1.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [(r.query_id, r["rank"], r.vec_id) for r in nearest.nearest_vectors(frame, "vec_id % 50 = 0").collect()]
    assert got == [(0, 1, 1), (0, 2, 2)]
    assert nearest.nearest_vectors(frame.limit(0), "vec_id % 50 = 0").count() == 0
