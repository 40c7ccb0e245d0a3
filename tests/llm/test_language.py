import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from keytide.llm.documents import read_documents
from keytide.llm.jobs import is_held_out, language_predictions, train_on_training_split
from keytide.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu ta",
    "bb": "zer ich und gen ver",
    "cc": "да не по ко ли",
}


def make_sentence(lang, num_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_sentence(lang, 400, seed), lang)
        for lang in SYLLABLES
        for seed in (1, 2, 2)
    ]
    rows += [(7, None, "unseen"), (8, "unlabelled", None)]
    return train_language_model(documents(spark, rows, ", lang string"))


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = dict(
        collect_rows(pq.read_table(f"{medium_dir}/documents.parquet").select([0, 2]))
    )
    predictions = language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs = read_documents(spark, small_dir)
    mislabeled_docs = docs.withColumn(
        "lang", when(is_held_out(), "wrong").otherwise(col("lang"))
    )
    baseline_model = train_on_training_split(docs)
    mislabeled_model = train_on_training_split(mislabeled_docs)
    assert baseline_model.languages == mislabeled_model.languages
    assert (baseline_model.log_ratios.value == mislabeled_model.log_ratios.value).all()


def test_estimates_language_shares_in_mixed_text(spark, model):
    parts = {
        "bb": make_sentence("bb", 600),
        "aa": make_sentence("aa", 400),
        "cc": make_sentence("cc", 100),
    }
    total_bytes = sum(len(part.encode()) for part in parts.values())
    prediction = identify_languages(
        documents(spark, [(1, " ".join(parts.values()))]), model
    ).first()
    assert [entry.lang for entry in prediction.languages] == list(parts)
    expected_shares = [len(part.encode()) / total_bytes for part in parts.values()]
    assert [entry.share for entry in prediction.languages] == pytest.approx(
        expected_shares, abs=0.02
    )
    assert (prediction.lang_pred, prediction.score) == prediction.languages[0]


def test_single_foreign_word_does_not_add_language(spark, model):
    text = f"{make_sentence('aa', 200)} zerich {make_sentence('aa', 200, 9)}"
    assert identify_languages(
        documents(spark, [(1, text)]), model
    ).first().languages == [("aa", 1)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = dict(make_edge_case_rows())
    predictions = identify_languages(documents(spark, texts.items()), model).collect()
    assert model.languages == list(SYLLABLES) and len(predictions) == len(texts)
    for row in predictions:
        has_letter = any(map(str.isalpha, texts[row.doc_id] or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_filter_keeps_only_known_and_mixed_language_texts(spark, model):
    mixed_text = " ".join(make_sentence(lang, 50) for lang in SYLLABLES)
    expected = [
        (1, make_sentence("aa", 3)),
        (2, mixed_text),
        (2, mixed_text),
        (None, make_sentence("cc", 9)),
    ]
    docs = documents(
        spark, [*expected, (3, None), (4, "12 34"), (5, "茶碗を洗う" * 20)]
    )
    assert_rows(
        filter_known_languages(docs, model), collect_rows(documents(spark, expected))
    )


def test_filter_keeps_short_text_with_typo(spark):
    rows = [
        (1, f"{make_sentence('aa', 400)} " * 3000, "aa"),
        (2, "kalo miqxwnu ta", None),
    ]
    docs = documents(spark, rows, ", lang string")
    assert (
        filter_known_languages(
            docs.filter("doc_id = 2"), train_language_model(docs)
        ).count()
        == 1
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")], ", lang string"
    )
    assert_rows(
        identify_languages(docs, train_language_model(docs)).select("lang_pred"),
        [("yy",)] * 2,
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = train_language_model(documents(spark, [], ", lang string"))
    docs = documents(spark, [(1, "words"), (2, "?")])
    predictions = identify_languages(docs, empty_model).collect()
    assert predictions == [(1, "und", 0.0, []), (2, "und", 0.0, [])]
    assert_rows(filter_known_languages(docs, empty_model).select("doc_id"), [(1,)])


def test_empty_input_returns_no_rows(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
