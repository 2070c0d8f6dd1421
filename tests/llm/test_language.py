"""Tests for mixed-language identification, using synthetic languages with overlapping syllables."""

import random
import zlib

import pytest

from playmart.llm import jobs, language
from playmart.llm.language import fit_language_model, identify_languages
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "an", "re"],
    "bb": ["sch", "en", "ür", "ge", "an", "re"],
    "cc": ["да", "но", "ми", "ст"],
}


def generate_language_text(lang, n_words, seed=0):
    rng = random.Random(f"{lang} {seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    rows += [
        rows[0],
        (None, "aa"),
        ("123", "no letters"),
        (generate_language_text("cc", 900), None),
    ]
    return fit_language_model(
        add_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows), "cell", "n")
    )


def predict_languages(spark, model, texts, **options):
    return sorted(
        identify_languages(documents(spark, texts), model, **options).collect()
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = jobs.language_mixtures(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in labels
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_language_shares_are_estimated_from_full_text(spark, model):
    mixes = [{"aa": 50}, {"aa": 30, "bb": 70}, {"aa": 50, "bb": 30, "cc": 20}]
    mixes.append({"cc": 120_000, "aa": 180_000})
    texts = [
        " ".join(generate_language_text(*part) for part in mix.items()).title()
        for mix in mixes
    ]
    for mix, row in zip(mixes, predict_languages(spark, model, texts), strict=True):
        expected_shares = {
            lang: count / sum(mix.values()) for lang, count in mix.items()
        }
        assert row.lang_shares == pytest.approx(expected_shares, abs=0.04)
        assert row.lang_pred == max(mix, key=mix.get)
        assert row.score == pytest.approx(max(expected_shares.values()), abs=0.04)


def test_penalty_prevents_single_word_from_adding_language(spark, model):
    text = f"{generate_language_text('aa', 30)} {generate_language_text('cc', 1)}"
    assert predict_languages(spark, model, [text])[0].lang_shares == {"aa": 1}
    assert set(predict_languages(spark, model, [text], penalty=0)[0].lang_shares) == {
        "aa",
        "cc",
    }


def test_handles_texts_without_letters_and_unknown_scripts(spark, model):
    assert model.languages == list(SYLLABLES)
    texts = [None, "", " \n", "12 + 3 = 15?", "\U0001f3b5 ́", "日本語"]
    docs = add_conflicting_columns(documents(spark, texts), "score", "lang")
    *no_letter_rows, unknown_script_row = sorted(
        identify_languages(docs, model).collect()
    )
    assert all(
        (row.lang_pred, row.score, row.lang_shares) == ("und", 0, {})
        for row in no_letter_rows
    )
    assert unknown_script_row.lang_pred in SYLLABLES and unknown_script_row.score < 0.6
    assert_conflicting_columns_preserved(no_letter_rows)


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, [("same words", "zz"), ("same words", "yy")])
    )
    result = identify_languages(documents(spark, [(None, "same")] * 2), tied_model)
    assert to_multiset(result.select("lang_pred", "score")) == to_multiset(
        [("yy", 0.5)] * 2
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert predict_languages(spark, empty_model, ["text"])[0].lang_pred == "und"
    assert predict_languages(spark, model, []) == []


def test_rejects_too_many_languages(spark):
    rows = [("text", str(n)) for n in range(language.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(create_df(spark, LABELLED_SCHEMA, rows))
