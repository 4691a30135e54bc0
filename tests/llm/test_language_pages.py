"""Languages and main texts on small made-up rows and on held-out documents."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from spendlens.llm.language import document_languages, language_of, train_languages
from spendlens.llm.page_text import extract_text, main_text, page_texts


def test_held_out_documents_get_their_language(spark, data_dir):
    found = document_languages(spark, f"{data_dir}/sf0.01")
    stated = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    checked = found.where("held_out").join(stated.where("lang is not null"), "doc_id")
    assert checked.where("lang = lang_pred").count() >= 0.98 * checked.count() > 0
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_mixtures_and_texts_without_letters(spark):
    # made-up languages with letters of their own
    train = [(i, "abba bab aab baba " * 5, "x") for i in range(9)] + [(i, "cddc dcd ccd dcdc " * 5, "y") for i in range(9)]
    docs = spark.createDataFrame([*train, (99, "abba", None), (98, None, "z")], "doc_id long, text string, lang string")
    model = train_languages(docs)
    texts = [(1, "baba abba bab aab"), (2, "abba bab aab dcd ccd baba " * 9), (3, None), (4, ""), (5, "12 !?"), (6, "ABBA")]
    rows = spark.createDataFrame(texts, "id long, text string").select("id", language_of(F.col("text"), model).alias("l"))
    got = {r.id: (r.l.lang_pred, r.l.languages) for r in rows.collect()}
    assert got == {1: ("x", ["x"]), 2: ("x", ["x", "y"]), 3: ("und", []), 4: ("und", []), 5: ("und", []), 6: ("x", ["x"])}
    empty = train_languages(docs.limit(0))
    assert rows.select(language_of(F.lit("abba"), empty)["lang_pred"]).first()[0] == "und"


PAGE = """<html><head><title>No</title><style>p{}</style></head><body>
<nav><a href=/>Home</a></nav><div class="cookie notice">We use cookies</div>
<article><h1>Tea &amp; toast</h1><p>One <b>bo</b>ld
 line<br>more<p>Yes.<script>var x="</p>";</script><aside>Read this too</aside>
<div class="comments"><p>First!</p></div><p>2 &lt; 3 &#233;</article>
<form><label>Name</label></form><footer>&copy; me</footer>"""


def test_main_text(spark):
    wanted = "Tea & toast One bold line more Yes. 2 < 3 é"
    assert main_text(PAGE) == wanted
    assert main_text(PAGE.replace("</article>", "")[:-60]).startswith("Tea & toast")
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>x"), (5, "<" * 50), (6, '<p a="')], "n int, html string")
    got = {r.n: r.t for r in pages.select("n", extract_text(F.col("html")).alias("t")).collect()}
    assert (got[1], got[2], got[3], got[4]) == (wanted, "", "", "")


def test_pages_without_an_article():
    running = "<p>" + "words of running text " * 12
    page = f"<ul><li><a>Home</a><li><a>News</a><li><a>Help</a></ul>{running}{running}{running}"
    assert main_text(page) == " ".join([("words of running text " * 12).strip()] * 3)


def test_short_paragraphs_without_an_article():
    running = " ".join(["words of running text"] * 12)
    menu = "<ul><li><a>Home</a><li><a>News</a></ul>"
    assert main_text("<p>Short one.</p>") == "Short one."
    assert main_text(f"{menu}<p>Short one.<p>{running}<p>Yes.<p>{running}") == f"Short one. {running} Yes. {running}"


def test_page_texts_of_a_folder(spark, out_dir):
    schema = "page_id long, url string, html string, text int, n_chars string"
    rows = [(1, "u", PAGE, 1, "x"), (1, "u", PAGE, 1, "x"), (None, None, None, None, None), (2, "v", "<p>" + "é " * 200_000, 1, "")]
    spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/pages.parquet")
    got = sorted((tuple(r) for r in page_texts(spark, out_dir).collect()), key=repr)
    text = main_text(PAGE)
    assert got == [(1, "u", text, len(text))] * 2 + [(2, "v", " ".join("é" * 200_000), 399_999), (None, None, "", 0)]
    spark.createDataFrame([], schema).write.parquet(f"{out_dir}/none/pages.parquet")
    assert page_texts(spark, f"{out_dir}/none").collect() == []


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout with-sidebar"><article>{}</article></div>',
        '<article class="post tag-social">{}</article>',
        '<main id="menu" class="social">{}</main>',
        '<form action="/"><div class="menu">Home</div><article>{}</article></form>',
        '<div class="page widget"><div id=share><main><div class="banner"><article>{}</article></div></main></div></div>',
        '<div class="no-comments has-menu">{}</div>',
    ],
)
def test_wrappers_named_like_page_parts_keep_the_article(page):
    running = " ".join(["words of running text"] * 12)
    assert main_text(page.format(f"<p>{running}<p>{running}")) == f"{running} {running}"


def test_comments_marked_up_as_articles():
    comment = '<div class="comments"><article>First!</article></div>'
    assert main_text(f"<article><p>Tea and toast</article>{comment}") == "Tea and toast"
    assert main_text(f"<article><p>Tea and toast{comment}</article>") == "Tea and toast"


@pytest.mark.parametrize("icon", ['<svg class="i"/>', "<title-bar>", "<select-menu></select-menu>", '<script src="a>b"></script>'])
def test_icons_and_custom_elements_do_not_hide_the_article(icon):
    assert main_text(PAGE.replace("<article>", f"{icon}<article>")) == main_text(PAGE) != ""


@pytest.mark.parametrize("broken", ["<a ", '<a "', "<script ", "<", "<div></p>", "<!x ", "<p a='"])
def test_broken_pages_take_time_in_proportion(broken):
    # made-up markup of about a megabyte that is never closed
    start = time.process_time()
    main_text(broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 5
