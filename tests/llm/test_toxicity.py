"""Test held-out accuracy and that both class models are probability distributions. Toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from curbsignal.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from curbsignal.llm.words import split_terms
from tests.llm.corpus import documents, generate_text
from tests.support import create_df

TOXIC_WORDS = ["grubwort", "snarfle", "blorking", "blorked", "blorker"]
LABEL_SCHEMA = "doc_id long, toxic int"


def is_toxic(number: int) -> bool:
    return number % 6 == 0


def text(number: int) -> str:
    """Generate a document: toxic ones contain toxic words or a toxic bigram, others its two words separately."""
    rng = random.Random(number)
    words = generate_text(number, 40 + number % 90).split()
    toxic_terms = ["mud wit"] * 3 if number % 24 == 0 else rng.choices(TOXIC_WORDS, k=3)
    for term in toxic_terms if is_toxic(number) else ["mud the", "of wit"]:
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, map(text, range(900)))


@pytest.fixture(scope="module")
def model(spark, docs):
    return train_toxicity_model(
        docs,
        create_df(spark, LABEL_SCHEMA, [(n, int(is_toxic(n))) for n in range(600)]),
    )


def test_classifies_held_out_texts_by_unigrams_and_bigrams(docs, model):
    clean_df = drop_toxic(docs.filter("doc_id >= 600"), model)
    assert {row.doc_id for row in clean_df.collect()} == {
        n for n in range(600, 900) if not is_toxic(n)
    }


def test_detection_is_robust_to_case_punctuation_unseen_suffixes_and_length(model):
    base = generate_text(7, 60)
    toxic = [
        f"{base} GRUBWORT!!,“Snarfle”",
        f"{base} blorkish the blorks",
        f"{text(6)} " * 500,
    ]
    scores = model.score(pa.array([*toxic, base, "", "?!"]))["score"]
    assert (scores > 0.5).tolist() == [True, True, True, False, False, False]
    assert scores[-2:].tolist() == [0, 0]


@pytest.mark.parametrize("context", ["the", "mud", "snarfle", "unheard"])
def test_next_word_probabilities_sum_to_one_for_both_classes(model, context):
    vocabulary = sorted({word for n in range(600) for word in text(n).split()})
    texts = pa.array([f"{context} {word}" for word in [*vocabulary, "", "unknown"]])
    words = split_terms(texts).with_end_marks()
    next_word_probs = np.exp(model.log_probabilities(words))[:, words.starts[:-1] + 1]
    assert next_word_probs.sum(axis=1) == pytest.approx([1, 1], abs=1e-6)


@pytest.mark.parametrize("only", [0, 1])
def test_training_rows_are_capped_and_single_class_model_scores_zero(spark, docs, only):
    labels = create_df(spark, LABEL_SCHEMA, [(n, only) for n in range(900)])
    model = train_toxicity_model(docs, labels, max_training_rows=9)
    assert model.documents == 9
    assert {row.score for row in score_toxicity(docs, model).collect()} == {0.0}


@pytest.mark.parametrize("place", [0, 10_017, 20_000])
def test_detects_toxic_passage_in_long_text(model, place):
    words = generate_text(11, 20_000).split()
    toxic_text = " ".join([*words[:place], text(606), *words[place:]])
    assert (
        model.score(pa.array([toxic_text, " ".join(words)]))["score"] > 0.5
    ).tolist() == [True, False]


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [generate_text(1, 3_000), "", text(6), "one", generate_text(2, 700)]
    batch_margins = model.score(pa.array(texts))["margin"].tolist()
    assert batch_margins == [model.score(pa.array([doc]))["margin"][0] for doc in texts]


def test_near_duplicates_of_toxic_text_do_not_bias_its_benign_words(spark):
    topic_words = [f"{chr(97 + n % 26)}{n}topic" for n in range(150)]
    duplicates = [
        " ".join([*topic_words[:n], f"edit{n}", *topic_words[n:], *TOXIC_WORDS])
        for n in range(60)
    ]
    labels = create_df(
        spark, LABEL_SCHEMA, [(n, int(n >= 600 or is_toxic(n))) for n in range(660)]
    )
    test_texts = pa.array(
        [f"{generate_text(9, 80)} {' '.join(topic_words[:8])}", duplicates[7]]
    )
    single_copy_scores, all_copies_scores = (
        train_toxicity_model(
            documents(spark, [*map(text, range(600)), *subset]), labels
        ).score(test_texts)
        for subset in (duplicates[:1], duplicates)
    )
    assert all_copies_scores["margin"] == pytest.approx(single_copy_scores["margin"])
    assert (all_copies_scores["score"] > 0.5).tolist() == [False, True]
