"""Tests for language identification, using synthetic pages built from held-out sample documents."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, split, substring

from auditsift.llm.inputs import load_corpus_table
from auditsift.llm.language import identify_languages, page_languages
from auditsift.llm.language_model import LanguageModel
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def documents(spark, tables):
    """Mark 20% of documents as held out, hashing the text prefix to keep duplicates in the same split."""
    docs = load_corpus_table(spark, f"{tables}/sf0.01", "documents")
    return docs.withColumn(
        "held_out", pmod(F.hash(substring("text", 1, 100)), lit(5)) == 0
    )


@pytest.fixture(scope="module")
def model(documents):
    return LanguageModel.fit(documents.filter("not held_out"))


@pytest.fixture(scope="module")
def held_out(documents):
    return (
        documents.filter("held_out").orderBy("doc_id").select("lang", "text").collect()
    )


def classify_pages(spark, model, pages):
    result_df = identify_languages(
        table(spark, [(i, *page) for i, page in enumerate(pages)], PAGES_SCHEMA), model
    )
    return result_df.orderBy("page_id").collect()


def compute_accuracy(rows, column, held_out):
    return sum(row[column] == doc.lang for row, doc in zip(rows, held_out)) / len(
        held_out
    )


def test_identifies_language_of_full_texts(spark, model, held_out):
    assert (
        compute_accuracy(
            classify_pages(spark, model, [(None, doc.text) for doc in held_out]),
            "language",
            held_out,
        )
        > 0.97
    )


def test_fusion_outperforms_individual_signals_on_one_word_pages(
    spark, model, held_out
):
    rng = random.Random(1)

    def add_label_noise(language):
        return language if rng.random() < 0.7 else rng.choice(model.languages)

    pages = [
        (
            f"http://site-{add_label_noise(doc.lang)}.example/",
            f'<html lang="{add_label_noise(doc.lang)}">{rng.choice(doc.text.split())[:3]}',
        )
        for doc in held_out * 3
    ]
    rows = classify_pages(spark, model, pages)

    signal_accuracies = [
        compute_accuracy(rows, f"{signal}_language", held_out * 3)
        for signal in ("text", "declared", "address")
    ]
    assert (
        compute_accuracy(rows, "language", held_out * 3) > max(signal_accuracies) + 0.05
    )


def test_each_signal_determines_language_when_others_are_missing(
    spark, model, held_out
):
    text_by_lang = {doc.lang: doc.text for doc in held_out if len(doc.text) > 1000}
    known_pages = [
        ("http://a.one.example/", text_by_lang["de"]),
        ("http://b.one.example/", text_by_lang["es"]),
    ] * 8
    known_pages += [("http://b.one.example/", text_by_lang["es"])] * 20 + [
        ("http://two.example/", text_by_lang["en"])
    ] * 40
    cases = [
        ("http://user@A.one.example:80/", None, "de"),
        ("http://new.one.example/", "", "es"),
        ("http://three.example/", "<p>123</p>", "en"),
        ("http://example.fr/", None, "fr"),
        (None, "<HTML class=x LANG='de-AT'>", "de"),
        ("no address", '<html lang="xx">', "en"),
        (
            "http://a.one.example/",
            f'<html lang="en"><nav>{text_by_lang["en"] * 3}</nav><!-- {text_by_lang["es"]} -->{text_by_lang["fr"]}',
            "fr",
        ),
        (None, text_by_lang["es"] * 500 + "<script " * 20_000, "es"),
    ]

    rows = classify_pages(spark, model, [case[:2] for case in cases] + known_pages)

    assert [row.language for row in rows[: len(cases)]] == [case[2] for case in cases]
    assert [row.text_language for row in rows[:6]] == [None] * 6


def test_sample_page_language_matches_url_path(spark, tables):
    pages_df = load_corpus_table(spark, f"{tables}/sf0.01", "pages")
    is_correct = col("language") == split("url", "/")[3]

    assert (
        page_languages(spark, f"{tables}/sf0.01")
        .join(pages_df, "page_id")
        .filter(is_correct)
        .count()
        > 0.95 * pages_df.count()
    )


def test_empty_tables(spark, model):
    untrained_model = LanguageModel.fit(
        table(spark, [(None, "text"), ("en", None)], "lang string, text string")
    )

    assert classify_pages(spark, model, []) == []
    assert LanguageModel.fit(
        table(spark, [], "lang string, text string")
    ).languages == ["und"]
    assert [
        row.language
        for row in classify_pages(
            spark, untrained_model, [("http://a.example/", "text")] * 2
        )
    ] == ["und"] * 2
