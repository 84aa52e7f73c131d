"""URL rules, page texts and nearest vectors against plain computations."""

import html
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quote_engine.llm.extraction import extract_pages, extract_text
from quote_engine.llm.queries import URL_RULES
from quote_engine.llm.url_filter import DigestIndex, judge_urls
from quote_engine.llm.vector_search import nearest_vectors

import pyarrow as pa


def plain_verdict(url, rules):
    """Host, path, longest fitting rule and verdict, by trying every rule."""
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = []
    for rule, verdict in rules:
        domain, _, prefix = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + prefix):
            fitting.append((len(rule), rule, verdict))
    return host, path, *(max(fitting)[1:] if fitting else (None, "allow"))


def test_urls(spark, data_root):
    # Made up for the test.
    odd = [None, "", "no scheme", "http://", "https://ORG/", "http://org", "x://a.Example.ORG/en/1?q", "http://org?/", "a://b://c",
           "http://notexample.org/es/", "http://example.org:80/es/", "http://com/fr/", "http://fr.com/fr", "http://é.com/de/ü#x", "http://.org/a"]
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet").select("page_id", "url")
    pages = pages.union(spark.createDataFrame([(-n, url) for n, url in enumerate(odd)] * 2, "page_id long, url string"))
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    found = Counter(map(tuple, judge_urls(pages.withColumn("host", F.lit(1)), rules).collect()))
    assert found == Counter((row["page_id"], *plain_verdict(row["url"], URL_RULES)) for row in pages.collect())
    assert judge_urls(pages, rules.limit(0)).where("rule IS NOT NULL OR verdict <> 'allow'").count() == 0
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_strings_decide_between_equal_digests(scratch):
    DigestIndex.write(scratch, np.array([5, 7, 7, 7]), ["a/", "b/", "c/", "d/"], np.array([True] * 4))
    index = DigestIndex(scratch)
    assert index.find(np.array([7, 7, 7, 5, 9, 0]), pa.array(["d/", "x/", "b/", "a/", "a/", "a/"])).tolist() == [3, -1, 1, 0, -1, -1]


PAGE = """<!doctype html><html><head><title>Head &amp; title</title><style>p{{}}</style><script>if (a<b) "</p>"</script></head>
<body><header class="site-header"><h1>My site</h1></header><div id='main-menu'><ul><li><a href="/">Home</a></ul></div>
<div class="cookie-notice">We use cookies.</div><div class=intro>Welcome to the daily site.</div>
<div class="post"><h2>{title}</h2><p>First &lt;para&gt;
  of <b>{n}</b>&nbsp;lines.<p>Second<br>line {n}<ul><li>one {n}<li>two {n}</ul><form><input name=q>Search</form>
<!-- note --><aside>Also read this</aside></div><div>{extra}</div>
<section id="comments"><article class="comment"><p>Nice post {n}!</article></section><footer>&copy; {n}</footer>"""


def test_template_of_a_host_is_left_out(spark):
    pages = [
        (n, f"http://Host.example/{n}", PAGE.format(title=f"Title &amp;amp; {n}", n=n, extra="Printed on paper made of grass."))
        for n in range(12)
    ]
    pages += [(50, "http://other.example/", pages[3][2]), (51, None, None), (52, "x", ""), (53, "http://host.example/", "<p")]
    rows = {row["page_id"]: row["text"] for row in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), ["page_id"]).collect()}
    body = "Title &amp; {0}\nFirst <para> of {0} lines.\nSecond line {0}\none {0}\ntwo {0}"
    assert all(rows[n] == body.format(n) for n in range(12))
    assert rows[50] == "Welcome to the daily site.\n" + body.format(3) + "\nPrinted on paper made of grass."
    assert rows[51] == rows[52] == "" and len(rows) == len(pages)


def test_every_layout_of_a_host_has_its_own_template(spark):
    """Made-up blog and shop pages of one host, and one page of a layout too rare to learn from."""
    blog = '<html><body class="p{0}"><div class="blog"><div class="x">Grass paper blog</div><div class="post"><p>Story {0}</div></div>'
    shop = '<html><body><div class="shop item-{0}"><div class="y">Free parcels</div><div class="item"><p>Thing {0}</div></div>'
    rare = '<html><body><div class="blog"><div class="x">Grass paper blog</div><main><p>About us</main></div>'
    sources = [blog.format(n) for n in range(30)] + [shop.format(n) for n in range(20)] + [rare]
    rows = [(n, "kept", "http://a.example/", source) for n, source in enumerate(sources)]
    pages = spark.createDataFrame(rows, "page_id long, host string, url string, html string")
    found = {row["page_id"]: row for row in extract_pages(pages, ["page_id", "host"]).collect()}
    assert all(found[n]["text"] == f"Story {n}" for n in range(30))
    assert all(found[n]["text"] == f"Thing {n - 30}" for n in range(30, 50))
    assert found[50]["text"] == "About us" and found[50]["host"] == "kept"


def test_versions_of_one_article_are_not_template(spark):
    """Made-up pages: versions of one article that differ in a comment or an advert's number only, and other articles."""
    page = '<body><div class="intro">Daily site</div><article><p>{}<p>{}</article><div class="ad">{}</div><!-- {} -->'
    copies = [page.format("One story.", "It ends well.", n, n) for n in range(12)]
    others = [page.format(f"Story {n}.", f"End {n}.", n, n) for n in range(2)]
    rows = [(n, "http://a.example/", source) for n, source in enumerate(copies + others)]
    rows += [(100 + n, "http://b.example/", source) for n, source in enumerate(copies)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()
    wanted = {12: "Story 0.\nEnd 0.", 13: "Story 1.\nEnd 1."}
    assert {row["page_id"]: row["text"] for row in found} == {n: wanted.get(n, "One story.\nIt ends well.") for n, *_ in rows}


def test_wrappers_named_after_side_content_stay():
    text = "<p>A long enough line of the article."
    for page in (
        f'<body><div class="site has-sidebar"><div>{text}</div><div class="sidebar">Side</div></div>',
        f'<body><article class="post tag-social">{text}</article><div class="main-menu">Menu</div>',
        f'<body><form id="aspnetForm"><nav>Menu</nav><div>{text}</div></form>',
        f'<body><div class="widget">{text}<div class="ad">{"Buy this now. " * 9}</div></div>',
    ):
        assert extract_text(page, None, None) == text[3:]


def test_side_content_is_left_out_by_its_usual_names():
    """Made-up blocks with class names that comments, adverts and page furniture have."""
    names = "commentlist reader-comments comment-thread related-posts ad-slot google-ad footer-widgets share-buttons pagefooter"
    article = "<p>The first line of the article. " * 4
    for name in names.split():
        page = f'<body class="single comments-open"><div class="post no-comments">{article}</div><div class="{name}"><p>Side line</div>'
        assert extract_text(page, None, None) == "\n".join(["The first line of the article."] * 4), name


def test_a_menu_far_down_is_left_out():
    page = "<div>" * 3000 + "text<nav><div><ul><li>Menu</ul></div></nav> and more"
    assert extract_text(page, None, None) == "text\nand more"


def test_articles_are_whole(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    wanted = Counter()
    for row in pages.collect():
        inner = "".join(re.findall(r"<article>(.*?)</article>", row["html"] or "", re.DOTALL))
        lines = re.sub(r"<[^>]*>", " ", re.sub(r"</?(?:p|h1)>", "\n", inner)).split("\n")
        lines = [" ".join(html.unescape(line).split()) for line in lines]
        wanted[row["page_id"], "\n".join(filter(None, lines))] += 1
    assert Counter(map(tuple, extract_pages(pages, ["page_id"]).collect())) == wanted


def test_deep_and_long_pages():
    deep = "<div>" * 5000 + "text"
    assert extract_text(deep, None, None) == "text"
    assert extract_text(deep, deep + "<p>more", [1]) == "text"
    long = "<article>" + "<p>some words" * 20000
    assert extract_text(long, None, None).count("\n") == 19999


def plain_nearest(rows, queries, k):
    """The k nearest usable vectors of every usable query, measured against all of them."""
    usable = [(key, np.array(v, dtype=float)) for key, v in rows if key is not None and v and None not in v]
    usable = [(key, v) for key, v in usable if np.isfinite(v).all() and v.any()]
    found = {}
    for key, vector in usable:
        if queries(key):
            near = sorted({(float(np.sqrt(((v - vector) ** 2).sum())), other) for other, v in usable if other != key})
            found[key] = near[:k]
    return found


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(0)
    rows = [(n, rng.normal(size=4).round(1).tolist()) for n in range(60)]
    rows += [(100 + n, [1.0, 2.0, 3.0, 4.0]) for n in range(15)]
    rows += [(200, None), (210, [0.0] * 4), (220, [1.0, None, 0.0, 0.0]), (230, [float("nan"), 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, id int")
    got = {}
    for row in nearest_vectors(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append((row["score"], row["vec_id"]))
    wanted = plain_nearest(rows, lambda key: key % 10 == 0, 10)
    assert {k: [v for _, v in near] for k, near in got.items()} == {k: [v for _, v in near] for k, near in wanted.items()}
    assert nearest_vectors(table.limit(0), table).count() == 0
    few = table.where("vec_id < 3")
    assert nearest_vectors(few, few).count() == 6


def test_recall(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    wanted = plain_nearest(map(tuple, table.collect()), lambda key: key % 20 == 0, 10)
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    hits = sum(row["vec_id"] in {key for _, key in wanted[row["query_id"]]} for row in found)
    assert len(found) == 10 * len(wanted) and hits >= 0.95 * len(found)
