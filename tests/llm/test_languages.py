"""Test language identification on held-out texts and mixed-language texts of known proportions."""

import zlib

import pytest
from pyspark.sql import functions as F

from tellerwatch.llm import jobs
from tellerwatch.llm.conventions import is_held_out, read_corpus_table
from tellerwatch.llm.languages import LanguageModel, filter_by_language_score
from tests.llm.corpus import make_documents, generate_text, table

SYLLABLES = {"aa": "ba ko mi tu re", "bb": "sch ung ä ver keit", "cc": "жи ло ст ва ны"}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    labels = [*SYLLABLES] * 10
    texts = [
        generate_text(seed, 200, SYLLABLES[label]) for seed, label in enumerate(labels)
    ]
    return LanguageModel.fit(
        make_documents(spark, [*texts, None, "zzz"], lang=[*labels, "aa", None])
    )


def predict_languages(spark, model: LanguageModel, texts: list) -> list:
    predictions_df = make_documents(spark, texts).select(
        "doc_id", model.identify(spark, "text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def make_mixed_language_text(**word_counts: int) -> str:
    return " ".join(
        generate_text(99, count, SYLLABLES[label])
        for label, count in word_counts.items()
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample_dir)}
    predictions = sorted(jobs.document_languages(spark, sample_dir).collect())
    folds = [zlib.crc32(b"%d" % doc_id) % 4 for doc_id in sorted(true_labels)]
    assert [row.held_out for row in predictions] == [fold == 2 for fold in folds]
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.99 * len(is_correct) and all(
        0 <= row.score <= 1 for row in predictions
    )

    masked_label = F.when(is_held_out(4), "xx").otherwise(F.col("lang"))
    masked_df = read_corpus_table(spark, sample_dir).withColumn("lang", masked_label)
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        sorted(jobs.document_languages(spark, str(tmp_path)).collect()) == predictions
    )


def test_estimates_language_proportions_and_ignores_isolated_words(spark, model):
    texts = [
        make_mixed_language_text(aa=70, cc=30),
        make_mixed_language_text(aa=20, bb=50, cc=30),
        make_mixed_language_text(bb=500, cc=1),
    ]
    bilingual, trilingual, noisy = predict_languages(spark, model, texts)
    assert (bilingual.lang, bilingual.languages) == ("aa", ["aa", "cc"])
    assert [bilingual.score, *bilingual.proportions] == pytest.approx(
        [0.7, 0.7, 0.3], abs=0.01
    )
    assert trilingual.languages == ["bb", "cc", "aa"]
    assert trilingual.proportions == pytest.approx([0.5, 0.3, 0.2], abs=0.01)
    assert (noisy.languages, noisy.score) == (["bb"], 1.0)


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = predict_languages(
        spark, model, [make_mixed_language_text(aa=100_000, bb=150_000)]
    )
    assert (prediction.lang, prediction.score) == ("bb", pytest.approx(0.6, abs=0.01))


def test_non_alphabetic_texts_are_undetermined_and_unseen_languages_score_zero(
    spark, model
):
    texts = [None, "", " \n", "12 ... € 🙂", "漢字 漢字", "qqq xyzzy", "bako", "bako"]
    predictions = predict_languages(spark, model, texts)
    assert [tuple(row) for row in predictions[:4]] == [("und", 0.0, [], [])] * 4
    assert [row[:3] for row in predictions[4:6]] == [("aa", 0.0, ["und"])] * 2
    documents_df = make_documents(spark, texts)
    filtered_df = filter_by_language_score(documents_df, model)
    assert filtered_df.columns == documents_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {6, 7}


def test_breaks_ties_between_equally_frequent_languages_alphabetically(spark):
    tied_model = LanguageModel.fit(
        make_documents(spark, ["same words"] * 2, lang=["yy", "xx"])
    )
    (prediction,) = predict_languages(spark, tied_model, ["same"])
    assert (prediction.lang, prediction.score) == ("xx", pytest.approx(1 / (2 + 1e-4)))


def test_learns_and_retains_rare_languages_among_hundreds(spark):
    # The languages are synthetic. Each uses three characters that no other language uses.
    labels = [f"x{i:03}" for i in range(230)]
    letters = [chr(0x4E00 + i) for i in range(3 * len(labels))]
    texts = [
        generate_text(seed, 30, " ".join(letters[seed :: len(labels)]))
        for seed in range(len(labels))
    ]
    large_model = LanguageModel.fit(
        make_documents(spark, texts + texts[30:], lang=labels + labels[30:])
    )
    assert filter_by_language_score(
        make_documents(spark, texts), large_model
    ).count() == len(texts)
    assert [row.lang for row in predict_languages(spark, large_model, texts)] == labels
    assert large_model.languages == (*labels[30:], *labels[:30])


def test_empty_model_predicts_undetermined_and_keeps_all_rows(spark):
    empty_model = LanguageModel.fit(make_documents(spark, []))
    assert [row.lang for row in predict_languages(spark, empty_model, ["text"])] == [
        "und"
    ]
    assert predict_languages(spark, empty_model, []) == []
    assert (
        filter_by_language_score(make_documents(spark, ["text"]), empty_model).count()
        == 1
    )
