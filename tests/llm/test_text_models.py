"""Language identification, the language model, quality rules and page extraction."""

import math
import random
import re
from collections import Counter

import zstandard
from pyspark.sql import functions as F

from corpus_pipeline import in_a_language
from roadwx.llm import languages
from roadwx.llm.quality import LEVEL, compression_verdict, quality_rules
from roadwx.llm.texts import WORD, documents
from roadwx.llm.web_pages import extract_text, main_text


def test_languages_of_held_out_documents(spark, sf_small):
    docs = documents(spark, sf_small)
    found = languages.document_languages(spark, sf_small).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert right >= 0.98 * total


def test_mixed_and_odd_texts_in_language_identification(spark):
    # Made-up "languages" with their own letters.
    rng = random.Random(1)
    one, two = (" ".join("".join(rng.choices(letters, k=5)) for _ in range(400)) for letters in ("abcde", "vwxyz"))
    model = languages.learn_languages(spark.createDataFrame([(one, "p"), (two, "q"), (None, "q"), ("x", None)], "text string, lang string"))
    rows = [(1, one[:900] + two[:500]), (2, two), (3, None), (4, "12 !?")]
    found = {r.doc_id: r for r in languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), *model).collect()}
    assert set(found[1].languages) == {"p", "q"} and found[1].lang_pred == "p" and 0.55 < found[1].score < 0.75
    assert found[2].lang_pred == "q" and found[3].lang_pred == found[4].lang_pred == "und" and found[3].score == 0
    empty = languages.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), *empty).where("lang_pred = 'und'").count() == 4


def test_documents_of_an_unlabelled_table_stay(spark):
    rows = [(1, "some words", None), (2, "два слова", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in in_a_language(spark, docs, "").collect()} == {1, 2}


def test_quality_rules(spark):
    rng = random.Random(8)
    clean = " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(400))
    noise = " ".join("".join(map(chr, rng.choices(range(33, 127), k=6))) for _ in range(900))
    texts = [None, "", "few words", clean, "same line here\n" * 100, noise, clean + "\n" + clean[:30] + "\n" + clean[:30]]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(7)] == [False, False, False, True, False, False, True]
    assert [got[i].base_failed for i in range(7)] == [True, True, True, False, True, False, False]
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(k, k + 3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
        assert got[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert got[4].n_dup_lines == 99 and got[6].n_dup_lines == 1


def test_a_repetitive_second_half_fails_a_text_of_two_chunks():
    # Made-up words.
    rng = random.Random(9)
    clean = " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(2000)).encode()
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    assert compression_verdict(clean[:8000], compressor)[1:] == (0, True)
    assert compression_verdict(clean[:4096] + b"the same again " * 260, compressor)[1:] == (3900 / 7996, False)


def test_main_text(spark):
    # A made-up page with everything that surrounds an article.
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header>Site</header><nav><ul><li>Home</ul></nav>
    <div class="cookie-notice">We use cookies, many of them.</div><article><h1>Big &amp; small</h1><p>First  para,<br>two <b>lines.<p>Second
    one.</p><div class="ad">Buy now.</div><form>Mail <input></form></article><section id="comments"><p>Nice, very nice.</p></section>
    <aside>More</aside><footer>End.</footer>"""
    assert main_text(page) == "Big & small\n\nFirst para, two lines.\n\nSecond one."
    plain = "<div><ul><li><a>x</a></ul><div><p>" + "Some long text, with words. " * 20 + "<p>" + "More of it, here. " * 20 + "</div></div>"
    assert main_text(plain).count("\n\n") == 1
    odd = [(1, "u", None), (2, None, ""), (3, "u", "<p>"), (4, "u", "just text"), (5, "u", "<p>cut <a hre")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(spark.createDataFrame(odd, "page_id long, url string, html string")).collect()}
    assert got[1] == got[2] == got[3] == ("", 0) and got[4] == ("just text", 9) and got[5][0].startswith("cut")


def test_main_text_keeps_tables_long_quotes_and_wrapped_articles():
    # Made-up pages.
    paragraphs = [f"Paragraph {i}, of middling length. " + "It goes on, as texts do. " * 11 for i in range(30)]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    table = "<table><tr><td>Rainfall</td><td>12 mm</td></tr><tr><td>Wind</td><td>3 m/s</td></tr></table>"
    listing = "<pre>" + "x = call(y); " * 400 + "</pre>"
    links = "<ul class='sidebar'><li><a>Home</a><li><a>Shop</a></ul><div class='site-footer'>Imprint</div>"
    for page in (f"<article>{body}{table}{listing}</article>{links}", f"<div class='content has-sidebar'><div>{body}{table}{listing}</div>{links}</div>"):
        text = main_text(f"<html><body>{page}</body></html>")
        assert all(part.strip() in text for part in paragraphs)
        assert all(part in text for part in ("Rainfall", "12 mm", "Wind", "3 m/s", "call(y)"))
        assert not any(part in text for part in ("Home", "Shop", "Imprint"))


def test_main_text_of_pages_whose_names_mislead():
    # Made-up pages: page builders call everything a widget, and headings have ids for links.
    told = [f"Sentence {i} of the story, told at some length. It goes on here, and then it ends." for i in range(6)]
    menu = "<div class='elementor-nav-menu'><ul><li>Home<li>News</ul></div>"
    widgets = "".join(f"<div class='elementor-widget elementor-text'><p>{text}</p></div>" for text in told)
    assert main_text(f"<body>{menu}{widgets}</body>") == "\n\n".join(told)
    sections = "".join(f"<section id='{name}'><p>{text}</p></section>" for name, text in zip(("intro", "search", "related"), told))
    assert main_text(f"<article>{sections}</article>") == "\n\n".join(told[:3])
    assert main_text("<article><p>The area, as known, is <math><mi>a</mi><mo>=</mo><mn>4</mn></math>.</p></article>") == "The area, as known, is a=4."
    comments = "".join(f"<div class='user-comments'><p>{text * 3}</p></div>" for text in told)
    assert main_text(f"<div class='post has-comments'><p>{told[0]}</p><p>{told[1]}</p></div>{comments}") == "\n\n".join(told[:2])
