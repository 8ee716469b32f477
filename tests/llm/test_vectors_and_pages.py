"""Vector groups against all pairs, and page texts against hand-worked answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from dockflow.llm import embedding_join, main_text


def test_vector_groups(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 8))
    rows = [(i, (centers[i % 12] + 0.35 * rng.normal(size=8)).tolist(), i % 2) for i in range(240)]
    rows += [(240, rows[0][1], 0), (241, None, 0), (242, [0.0] * 8, 0), (243, rows[0][1], None),
             (244, [math.nan] * 8, 0), (245, [None] * 8, 0), (246, [1.0], 0), (247, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_join.near_vectors(frame).collect()}
    units = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v, _ in rows[:241]}
    links = {i: {j for j in units if j != i and rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.93} for i in units}
    for i in range(248):
        reach, new = {i}, [i]
        while new:
            more = links.get(new.pop(), set()) - reach
            reach |= more
            new += more
        assert got[i] == (len(links.get(i, ())), min(reach), i == min(reach))


def test_page_texts(spark):
    # Made-up pages.
    menu = "<p>home news weather sport travel money food style</p>"
    article = "<nav>menu</nav><article><h1>A&amp;B</h1><p>one <b>t</b>wo<br>three<div class='comments'><p>no</p></div></article>"
    pages = [(1, "http://a.org/1", article + "<footer>no</footer>"), (2, "http://a.org/2", menu + "<p>first story"),
             (3, "http://a.org/3", menu + "<div>second story</div>"), (7, "http://a.org/7", menu + "<h2>third</h2>story"), (4, "http://b.org/3", menu), (5, None, None), (6, "x", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.main_texts(frame).collect()}
    assert got == {1: "A&B one two three", 2: "first story", 3: "second story", 7: "third story",
                   4: "home news weather sport travel money food style", 5: "", 6: ""}


def test_runs_that_a_host_repeats_leave_articles(spark):
    # Made-up pages.
    notice = "<p>our offices stay closed on all public holidays this year</p>"
    pages = [(i, f"http://a.org/{i}", f"<article><p>story begins {i}</p>{notice}<p>{i} ends</p></article>") for i in range(3)]
    pages += [(3, "http://a.org/3", pages[0][2] + "<footer>again</footer>"), (4, "http://b.org/4", f"<article>{notice}</article>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.main_texts(frame).collect()}
    assert got == {0: "story begins 0 0 ends", 1: "story begins 1 1 ends", 2: "story begins 2 2 ends",
                   3: "story begins 0 0 ends", 4: "our offices stay closed on all public holidays this year"}


def test_common_runs_against_all_windows(spark):
    """Runs on most pages of a host go; runs that fewer pages share stay whole."""
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(list("abc"), rng.integers(0, 60))) for _ in range(60)]
    texts += [texts[0], texts[3], texts[3], *(["a b c a b c a b c"] * 2)]
    hosts = [i % 3 for i in range(63)] + [7, 7]
    frame = spark.createDataFrame([(i, f"http://h{h}.org", t) for i, (h, t) in enumerate(zip(hosts, texts))], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.main_texts(frame, run=4).collect()}
    removed = kept = 0
    for i, text in enumerate(texts):
        words, pages = text.split(), {f" {t} " for h, t in zip(hosts, texts) if h == hosts[i]}
        share = [sum(f" {' '.join(words[k : k + 4])} " in p for p in pages) for k in range(len(words) - 3)]
        gone = {k + j for k, n in enumerate(share) for j in range(4) if n >= 3 and 2 * n > len(pages)}
        assert got[i] == " ".join(w for k, w in enumerate(words) if k not in gone)
        removed, kept = removed + len(gone), kept + sum(1 < n and 2 * n <= len(pages) for n in share)
    assert removed and kept


def test_a_run_counts_on_whichever_pages_it_stands(spark):
    """A run on just over half of a large host's pages goes, also if their hashes are all alike."""
    # Made-up pages; those with the notice all have hashes in the upper part of the range.
    notice = "our offices stay closed on all public holidays"
    pages = (spark.range(3000).selectExpr("id AS page_id", "concat('http://a.org/', id) AS url",
                                          f"if(id < 2000, concat('story ', id, ' {notice}'), concat('story ', id)) AS html")
             .withColumn("hash", F.expr("pmod(xxhash64(html, xxhash64('a.org')), 2147483648L) / (2147483648L)")))
    pages = pages.where("page_id < 2000 AND hash > 0.45").limit(401).unionByName(pages.where("page_id >= 2000").limit(400))
    texts = [r.text for r in main_text.main_texts(pages.drop("hash")).collect()]
    assert len(texts) == 801 and not any("offices" in text for text in texts)


def test_articles_of_a_table_stay_whole(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    rows = pages.collect()
    got = {r.page_id: r.text for r in main_text.main_texts(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[r.page_id] == " ".join(main_text.blocks(r.html or "")) for r in rows)


def test_skipped_elements_end_before_the_article():
    # Made-up pages.
    article = "<article><p>the whole long story</article>"
    for page in (f"<div class='no-sidebar with-comments'>{article}</div>", f"<div class='widget'><div id=related>{article}</div></div>",
                 f"<form>{article}<p>bye</form>", f"<p class='ad'>buy{article}", f"<ul><li class=share>x<li class=share>y</ul>{article}",
                 f"{article}<aside><article>teaser</article></aside>", f"<div class=widget>{article[:-10]}",
                 article.replace("<article", "<article class='post sponsored'"),
                 "<article><p class=ad>buy<p>the whole long story</article>",
                 "<article><div class=ad><p>buy<div>it</div></div>the whole long story<p class=ad>now</article><p>more"):
        assert main_text.blocks(page) == ["the whole long story"], page
    assert main_text.blocks("<main>a longer text<div class=related><article>teaser</article></div></main>") == ["a longer text"]
    assert main_text.blocks("<ul><li class=ad>x<ul><li>y</ul>z<li>kept</ul>") == ["kept"]
