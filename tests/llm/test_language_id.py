"""Test held-out accuracy and rejection of uncertain predictions, using synthetic languages."""

from itertools import product

import pytest

from curbsignal.llm.language_id import identify_language, train_dictionaries
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import create_df

SYLLABLES = {
    "aa": "ba re mi tor lun kes",
    "bb": "sch ung ein ber tor ach",
    "cc": "жи ло ва ст ник ом",
}
VOCABULARY_BY_LANGUAGE = {
    lang: list(map("".join, product(syllables.split(), repeat=3)))
    for lang, syllables in SYLLABLES.items()
}


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["aa", "aa", "bb", "cc"] * 100
    rows = [
        (n, generate_text(n, 8 + n % 70, VOCABULARY_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows)


@pytest.fixture(scope="module")
def dictionaries(docs):
    return train_dictionaries(docs.filter("doc_id < 300"))


def predict_languages(spark, texts, dictionaries):
    predictions_df = identify_language(documents(spark, texts), dictionaries).orderBy(
        "doc_id"
    )
    return predictions_df.select("closest_lang", "lang_pred").collect()


def test_predicts_language_of_held_out_texts(docs, dictionaries):
    rows = identify_language(docs.filter("doc_id >= 300"), dictionaries).collect()
    assert all(row.lang_pred == row.lang and 0 < row.margin < 1 for row in rows)


def test_dictionaries_are_bounded_and_independent_of_partitioning(docs):
    first, second = (
        train_dictionaries(docs.repartition(n), 4, max_languages=2) for n in (1, 5)
    )
    assert (
        first == second and list(first) == ["aa", "bb"] and len(first["aa"]) <= 4 * 257
    )


def test_low_margin_and_non_alphabetic_texts_are_undetermined(spark, dictionaries):
    rows = predict_languages(spark, ["東京", None, "", "12 + 3 = 15 🙂"], dictionaries)
    assert rows == [("aa", "und"), *[("und", "und")] * 3]


def test_prediction_uses_full_text_not_only_prefix(spark, dictionaries):
    text = (
        generate_text(1, 25, VOCABULARY_BY_LANGUAGE["aa"])
        + " "
        + generate_text(2, 300, VOCABULARY_BY_LANGUAGE["cc"])
    )
    assert predict_languages(spark, [text], dictionaries) == [("cc", "cc")]


def test_handles_one_or_zero_dictionaries(spark, dictionaries):
    texts = [generate_text(999, 30, VOCABULARY_BY_LANGUAGE["bb"]), "東京"]
    assert predict_languages(spark, texts, {"bb": dictionaries["bb"]}) == [
        ("bb", "bb"),
        ("bb", "und"),
    ]
    assert predict_languages(spark, texts, {}) == [("und", "und")] * 2
