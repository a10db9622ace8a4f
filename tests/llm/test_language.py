"""Test language identification on held-out documents and on texts with known language proportions."""

import zlib

import pytest

from playtally.llm.language import fit_language_model, identify_languages
from playtally.llm.queries import document_languages
from playtally.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, tiny_data):
    return fit_language_model(read_documents(spark, tiny_data))


def test_identifies_language_of_held_out_documents(spark, small_data):
    docs = read_stored_rows(small_data)
    predictions = index_by_id(document_languages(spark, small_data))
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.95 * len(held_out)


def test_recovers_languages_and_proportions_from_full_text(spark):
    # Three synthetic languages.
    phrases = {
        "aa": "kala muna talo ",
        "bb": "brrsk dvorzh prst ",
        "cc": "éléphant où ça ",
    }
    model = fit_language_model(
        make_documents(
            spark,
            [{"lang": lang, "text": text * 2000} for lang, text in phrases.items()],
        )
    )
    mixes = [
        {"aa": 100},
        {"bb": 70, "cc": 30},
        {"cc": 10_000, "bb": 20_000, "aa": 70_000},
    ]
    texts = [
        "".join(phrases[lang] * count for lang, count in mix.items()) for mix in mixes
    ]
    predictions = index_by_id(
        identify_languages(
            make_documents(spark, [*texts, phrases["aa"] * 100 + "prst"]), model
        )
    )
    for doc_id, mix in enumerate([*mixes, {"aa": 1}]):
        proportions = {lang: count / sum(mix.values()) for lang, count in mix.items()}
        assert dict(predictions[doc_id].languages) == pytest.approx(
            proportions, abs=0.02
        )
        assert predictions[doc_id].lang_pred == max(mix, key=mix.get)


def test_texts_without_letters_are_undetermined_and_partitioning_has_no_effect(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 € 😀"]
    docs_df = make_documents(spark, texts)
    predictions = index_by_id(identify_languages(docs_df.coalesce(1), model))
    for doc_id, text in enumerate(texts):
        if any(character.isalpha() for character in text or ""):
            assert predictions[doc_id].lang_pred in model.languages
        else:
            assert predictions[doc_id][-3:] == ("und", 0.0, [])
    assert index_by_id(identify_languages(docs_df.repartition(4), model)) == predictions


def test_breaks_ties_alphabetically(spark):
    docs_df = make_documents(
        spark, [{"lang": lang, "text": "same words"} for lang in ("yy", "xx")]
    )
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred"
        )
        == [("xx",)] * 2
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_missing_labels_duplicate_rows_conflicting_columns_and_empty_input(
    spark, copies
):
    docs_df = with_conflicting_columns(
        make_documents(spark, [{"doc_id": None, "text": "words"}] * copies),
        "score",
        "languages",
    )
    result_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert result_df.columns == [*docs_df.columns, "lang_pred"]
    assert (
        collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)] * copies
    )
