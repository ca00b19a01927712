import random
import time

import pytest

from chronolake.llm import html_text as H
from chronolake.llm import urls as U

PROSE = "The council said that the new line will open in the spring, and that it is going to be of use to all of the towns on the coast."


@pytest.mark.parametrize(
    "html, want",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        (f"<header>Site</header><article><h1>A &amp; B</h1><p>{PROSE}<p>Short  one<br>here.</article><footer>© us</footer>", f"A & B\n{PROSE}\nShort one here."),
        (f"<body><div class='menu'>The menu of the day is that of the house and it is for all to see</div><h2>Head</h2><p>{PROSE}</p><p>End.</p></body>", f"Head\n{PROSE}\nEnd."),
        (f"<main><p>{PROSE}</p><aside>{PROSE}</aside><section id=comments><p>{PROSE}</p></section><form>{PROSE}</form></main>", PROSE),
        (f"<article><script>var a = '<p>';</script><style>p {{}}</style><p>{PROSE}<!-- note --></p><div class=ad>{PROSE}</div></article>", PROSE),
        ("<article><p>Tiny.</p><p>Bits.</p></article><p>Out.</p>", "Tiny.\nBits."),
        (f"<article><p>{PROSE}</p><p><a href=/x>Read the other long story about the same coast and its towns</a></p></article>", PROSE),
        ("plain < text & more <", ""),
        (f"<article><div class=share>Share this with all of your friends</div><h1>Title</h1><p>By A. B.</p><p>{PROSE}</p></article>", f"Title\nBy A. B.\n{PROSE}"),
        (f"<p>{PROSE}<![foo[ x ]]></p><![if !IE]><p>End.</p><![endif]>", f"{PROSE}\nEnd."),
    ],
)
def test_main_text(html, want):
    assert H.main_text(html) == want


def test_unclosed_tags_take_linear_time():
    start = time.monotonic()
    for page in ("<b>" * 100_000 + "x", "<b>" * 50_000 + "<div>x</div></i>" * 20_000, "<li><b>" * 50_000):
        H.main_text(page)
    assert time.monotonic() - start < 20


def test_broken_markup_never_fails():
    rnd = random.Random(1)
    pieces = ["<", ">", "!", "[", "]", "--", "<!", "<![", "]]>", "<!--", "-->", "</", "<?", "a", " ", "=", "'", '"', "&", "#", "x", ";", "<p", "<script>", "CDATA[", "doctype", "&#1114112;", "\x00"]
    for _ in range(20_000):
        H.main_text("".join(rnd.choices(pieces, k=rnd.randint(1, 12))))


def test_undecided_blocks_follow_their_nearest_neighbours():
    assert H.second_labels([None, True, None, None, None, False, None], [False] * 7) == [True, True, True, True, False, False, False]
    assert H.second_labels([None, None], [True, False]) == [True, False]


def test_extraction_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, f"<p>{PROSE}" * 3000, "old", 5), (1, None, "old", 5)], "page_id bigint, html string, text string, c0 int")
    rows = H.extract_text(pages).collect()
    assert [(r["page_id"], r["c0"], len(r["text"])) for r in rows] == [(1, 5, 3000 * (len(PROSE) + 1) - 1), (1, 5, 0)]
    assert H.extract_text(pages.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model(spark):
    """Trained on invented hosts."""
    bad, good = ("casino-one", "big-casino", "casinos", "play-casino"), ("library", "museum", "garden", "school")
    rows = [(f"http://{host}.test/{path}", label) for label, hosts in ((1, bad), (0, good)) for host in hosts for path in ("a", "b/2")]
    return U.fit_url_model(spark.createDataFrame([*rows, (None, 1), ("http://x.test", None)], "url string, label int"))


def test_rules_and_verdicts(spark, model):
    rules = [("block", "net/"), ("allow", "a.net/en/"), ("block", "a.net/en/x")]
    want = {
        "http://b.net/": ("b.net", "/", "net/", "block"),
        "HTTPS://W.A.Net/en/y?q": ("w.a.net", "/en/y", "a.net/en/", "allow"),
        "http://a.net/en/x1#f": ("a.net", "/en/x1", "a.net/en/x", "block"),
        "http://ba.net/en/": ("ba.net", "/en/", "net/", "block"),
        "http://museum.net": ("museum.net", "", None, "allow"),
        "http://new-casino.test/a": ("new-casino.test", "/a", None, "block"),
        "x://museum.test\n/b\n?c": ("museum.test\n", "/b\n", None, "allow"),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = spark.createDataFrame([*enumerate(want), (50, "http://museum.test/" + "a/" * 20000)], "page_id bigint, url string").selectExpr("*", "1 AS host", "2 AS ngrams")
    rows = {r["page_id"]: r for r in U.judge_urls(urls, model, rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(want.values()):
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == verdict or verdict is None and rows[i]["verdict"] in ("allow", "block")
    assert len(rows) == len(want) + 1
    assert U.judge_urls(urls.limit(0), model, rules).count() == 0
