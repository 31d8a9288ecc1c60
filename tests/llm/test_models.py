"""Learned operators and url rules, on small rows made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm.html_text import extract_text, fit_blocks
from eventlens.llm.personal_data import count_candidates, find_personal_data, fit_redactor, redact
from eventlens.llm.toxicity import fit_toxicity, score_toxicity
from eventlens.llm.trees import fit_trees
from eventlens.llm.url_rules import judge_urls

PLAIN = "the quick cat sat on a warm mat while rain fell over the old town and nobody minded at all".split()


def test_toxicity_on_unseen_texts(spark):
    choose = random.Random(3)

    def text(toxic: int) -> str:
        return " ".join(choose.choices(PLAIN, k=40) + ["blockhead", "nitwit"] * toxic)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)] + [(600, None, 1), (601, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 400 or doc_id >= 600"))
    scored = score_toxicity(table, model).where("doc_id >= 400").collect()
    assert all(r.predicted == r.toxic for r in scored if r.doc_id < 600)
    assert all(0 <= r.score <= 1 for r in scored)
    assert score_toxicity(table.limit(0), fit_toxicity(table.limit(0), table.limit(0))).count() == 0


def test_secrets_are_found_by_their_form(spark):
    choose = random.Random(4)
    keys = ["".join(choose.choices("0123456789abcdef", k=40)) for _ in range(80)]
    rows = [(f'see token = "{k}" there, or order 2024-01-02 2024-01-03 and ==================',) for k in keys]
    redactor = fit_redactor(spark.createDataFrame(rows, "text string"))
    new = [("mail a@b.example, key 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432 end",), ("nothing here",), (None,), ("",)]
    table = spark.createDataFrame(new, "text string")
    assert [r.text for r in redact(table, redactor).collect()] == ["mail <email>, key <secret> end", "nothing here", None, ""]
    assert find_personal_data(table.limit(0), redactor).count() == 0


def test_rare_secrets_are_learned(spark):
    # keys made up for this test; 1 text in 100 names one
    choose = random.Random(6)
    keys = ["".join(choose.choices("0123456789abcdef", k=40)) for _ in range(22)]
    rows = [(f"order {i} of 2024-01-02 2024-01-03 and {'=' * (16 + i % 9)}",) for i in range(2000)]
    rows += [(f'see token = "{k}" there',) for k in keys[:20]]
    redactor = fit_redactor(spark.createDataFrame(rows, "text string"))
    new = spark.createDataFrame([(f'token = "{keys[20]}"',), (f"it was {keys[21]} then",), rows[0]], "text string")
    assert [r.text for r in redact(new, redactor).collect()] == ['token = "<secret>"', "it was <secret> then", rows[0][0]]
    one = fit_redactor(spark.createDataFrame(rows[:2001], "text string"))
    assert [r.text for r in redact(new, one).collect()][0] == 'token = "<secret>"'


def test_every_candidate_counts(spark):
    # keys made up for this test
    rows = spark.range(9000).selectExpr("""if(id % 3 = 0, concat('token = "', sha1(string(id)), '"'), concat(id, ' on 2024-01-02')) as text""")
    counts = {r.secret: r.n for r in count_candidates(rows).groupBy("secret").agg(F.sum("n").alias("n")).collect()}
    assert counts == {True: 3000, False: 6000}
    assert count_candidates(rows.limit(0)).count() == 0


def test_splits_are_sought_in_all_rows(spark):
    """A single row of 30,000 has the other label, and a value of its own; made up for this test."""
    rows, labels = np.zeros((30_000, 1)), np.zeros(30_000)
    rows[12_345] = labels[12_345] = 1
    chance = fit_trees(spark, rows, labels, trees=2, depth=1, weights=np.where(labels > 0, 30_000, 1)).chance(np.array([[0.0], [1.0]]))
    assert chance[0] < 0.5 < chance[1]


@pytest.fixture(scope="module")
def pages(spark):
    story = "<p>Rain fell over the old town, and nobody minded at all. The cat sat on a warm mat.</p>"
    rows = [(i, f"<html><body><nav><a href=/>Home</a></nav><article>{story * (i % 5 + 1)}</article></body></html>") for i in range(20)]
    return spark.createDataFrame(rows, "page_id long, html string")


def test_main_text(spark, pages):
    source = ('<head><title>T</title></head><body><header>Site</header><div class="sidebar"><p>More to read. And more.</p></div>'
              '<div class="post-content"><h1>Cats &amp; dogs</h1><p>They live\n here, in  peace, as they always did.<p>All of them.</div>'
              '<section id="comments"><p>I liked this one, thank you.</p></section><script>var a = "</p>";</script><footer>Us</footer>')
    table = spark.createDataFrame([(1, source), (2, None), (3, "")], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_text(table, fit_blocks(pages)).collect()}
    assert found == {1: "Cats & dogs They live here, in peace, as they always did. All of them.", 2: "", 3: ""}


TITLE, PARTS = "<h1>Title</h1>", [f"The {w} fell over the old town, and nobody minded it at all." for w in ("rain", "snow", "night")]
STORY = "".join(f"<p>{p}</p>" for p in PARTS)
MENU = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'
LAYOUTS = {
    "state of the page": f'<body class="single has-sidebar">{TITLE}{STORY}</body>',
    "state of the article": f'<body>{MENU}<article class="post comments-open category-social">{TITLE}{STORY}</article></body>',
    "picture that ends itself": f'<body><article><h1>Title<svg class="i"/></h1>{STORY}</article></body>',
    "tag of the site's own": f"<body><article>{TITLE}<button-group></button-group>{STORY}</article></body>",
    "button without an end": f"<body><main>{TITLE}<button class=x>{STORY}</main><script>var a = 1;</script></body>",
    "wrapper named by its sidebar": f'<body><div class="layout-sidebar"><div>{TITLE}{STORY}</div><aside><p>More to read.</p></aside></div></body>',
    "names that say nothing": f'<body>{MENU}<div class="x1"><div class="x2">{TITLE}{STORY}</div></div><footer><p>Us, 2024.</p></footer></body>',
    "reader comments": f'<body><article>{TITLE}{STORY}</article><div class="comments-area"><h2>Two replies</h2><ol><li class="comment">'
                       f'<article class="comment-body"><p>I liked this one.</p></article></li></ol></div></body>',
}


def test_main_text_of_many_layouts(spark, pages):
    table = spark.createDataFrame([(name, f"<html><head><title>T</title></head>{body}</html>") for name, body in LAYOUTS.items()],
                                  "page_id string, html string")
    found = {r.page_id: r.text for r in extract_text(table, fit_blocks(pages)).collect()}
    assert found == dict.fromkeys(LAYOUTS, " ".join(["Title", *PARTS]))


def test_url_rules(spark):
    rules = spark.createDataFrame([("block", "example.com", "/a/"), ("allow", "www.Example.com", "/a/"), ("block", None, "/")],
                                  "verdict string, host string, path string")
    urls = ["http://EXAMPLE.com/a/1?q", "https://m.www.example.com/a/", "http://notexample.com/a/", "example.com/a/", None,
            "http://example.com?/a/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = [tuple(r)[2:] for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("example.com", "/a/1", "example.com/a/", "block"), ("m.www.example.com", "/a/", "www.example.com/a/", "allow"),
                     ("notexample.com", "/a/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
                     ("example.com", "", None, "allow")]
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)
