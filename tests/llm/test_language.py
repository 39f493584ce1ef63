"""Tests for language identification. The hosts and pages are synthetic."""

import numpy as np
import pytest

from tests.llm.samples import collect_by_id, create_dataframe
from tests.support import data_dir, read_pandas, to_pandas
from yieldloom.llm import queries
from yieldloom.llm.language import identify_languages
from yieldloom.llm.language_model import LanguageModel, fit_language_model
from yieldloom.llm.markup import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_suffix,
    extract_visible_text,
)
from yieldloom.session import create_small_dataframe
from yieldloom.sources.tables import read_table

PAGES_SCHEMA = "doc_id long, text string, url string, tag string"


@pytest.fixture(scope="module")
def twin_model(spark) -> LanguageModel:
    """Fit a model in which "taxi" is equally likely in German and English."""
    training_rows = [("und der taxi", "de"), ("how why taxi", "EN-gb")]
    return fit_language_model(
        create_small_dataframe(spark, training_rows, "text string, lang string")
    )


def test_classifies_held_out_documents_from_text_only(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    model = fit_language_model(
        docs.where("pmod(xxhash64(text), 2) = 0"), docs_per_language=40
    )
    held_out = docs.where("pmod(xxhash64(text), 2) = 1")
    predictions = to_pandas(
        identify_languages(held_out, model).join(held_out, "doc_id")
    )
    assert (
        predictions.language == predictions.lang
    ).mean() > 0.98 and predictions.accepted.mean() > 0.98


def test_url_and_declared_language_resolve_ambiguous_text(spark, twin_model):
    german, english = "und der " * 20, "how why " * 20
    unambiguous_pages = [(german, "http://a.blog.com/x", "de")] * 15 + [
        (english, "https://b.shop.com", "en")
    ] * 15
    unambiguous_pages += [(english, "b.news.org", "en")] * 4 + [
        (german, "c.news.org", "de")
    ] * 4
    cases = {
        100: ("taxi", "http://a.blog.com/y", None, "de"),
        101: ("taxi", "https://user@B.shop.com:8080/", None, "en"),
        102: ("taxi", "http://new.blog.com", None, "de"),
        103: ("taxi", "http://unseen.co.uk", None, "en"),
        104: ("taxi", "http://unseen.at", None, "de"),
        105: ("taxi", None, "en-US", "en"),
        106: ("taxi", None, "DE", "de"),
        107: (english * 2000, "http://a.blog.com/z", "de", "en"),
        108: (german, "https://b.shop.com", "xx", "de"),
        109: (
            "совсем другой язык, которого никто не знает",
            "http://a.blog.com",
            "de",
            "und",
        ),
        110: (None, "http://a.blog.com", "de", "und"),
        111: ("12 + 3", "", "", "und"),
        112: ("taxi", "b.news.org", None, "en"),
        113: ("taxi", "c.news.org", None, "de"),
    }
    rows = [(doc_id, *page) for doc_id, page in enumerate(unambiguous_pages)] + [
        (doc_id, *case[:3]) for doc_id, case in cases.items()
    ]
    pages = create_small_dataframe(
        spark, [*rows, rows[0], (None, german, None, None)], PAGES_SCHEMA
    ).selectExpr("*", "1 AS host")
    result = collect_by_id(
        identify_languages(pages, twin_model, url_column="url", declared_column="tag")
    )
    assert len(result) == len(rows)
    assert {
        doc_id: (result[doc_id].language, result[doc_id].accepted) for doc_id in cases
    } == {doc_id: (case[3], case[3] != "und") for doc_id, case in cases.items()}
    assert (
        result[110].confidence == 0 and result[100].confidence > result[113].confidence
    )


def test_document_is_excluded_from_its_own_prior_and_ties_use_first_language(
    spark, twin_model
):
    row = identify_languages(
        create_dataframe(spark, [(1, "taxi taxi")]), twin_model, min_confidence=0.6
    ).first()
    assert (row.language, row.accepted) == ("de", False) and np.isclose(
        row.confidence, 0.5
    )


def test_empty_inputs_return_empty_model_and_result(spark):
    model = fit_language_model(
        create_small_dataframe(
            spark, [("text", None), (None, "en")], "text string, lang string"
        )
    )
    assert model.languages == ()
    assert identify_languages(create_dataframe(spark, []), model).collect() == []


def test_parses_html_and_urls(spark):
    html = '<HTML data-x xml:lang=Fr-ca><script>a="</p>"</script><nav>menu</nav><p>1 < 2 <b>ok</b><!-- open'
    meta = '<meta content="de" http-equiv="Content-Language">'
    rows = [
        (html, "HTTPS://me@www.Shop.co.uk.:80/a.de"),
        (meta, "src0"),
        (None, "http://10.0.0.1/"),
        ("", None),
    ]
    pages = create_small_dataframe(spark, rows, "html string, url string").withColumn(
        "host", extract_host("url")
    )
    parsed = pages.select(
        extract_visible_text("html"),
        extract_declared_language("html"),
        "host",
        extract_domain("host"),
        extract_suffix("host"),
    )
    assert [(text and text.split(), *rest) for text, *rest in parsed.collect()] == [
        (["1", "<", "2", "ok"], "fr", "www.shop.co.uk", "shop.co.uk", "co.uk"),
        ([], "de", "src0", "src0", ""),
        (None, None, "10.0.0.1", "10.0.0.1", ""),
        ("", None, "", "", ""),
    ]


def test_language_query_matches_url_paths_and_labels(spark):
    sf_dir = data_dir("sf0.01")
    result = to_pandas(queries.corpus_languages(spark, sf_dir))
    pages = result.merge(read_pandas(sf_dir, "pages"))
    docs = result.merge(read_pandas(sf_dir, "documents"))
    assert (len(result), len(pages), len(docs)) == (1250, 250, 1000)
    assert (pages.language == pages.url.str.split("/").str[3]).mean() > 0.97
    assert (docs.language == docs.lang).mean() > 0.98
