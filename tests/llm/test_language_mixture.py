"""Tests for language mixture estimation on known proportions and held-out documents."""

import numpy as np
import pytest

from staylens.llm import language_mixture, queries
from staylens.llm.language_mixture import fit_proportions, identify_languages, train
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    labelled_records = [
        (n, generate_text(n, 300, language), language)
        for n, language in enumerate(SYLLABLES)
    ]
    invalid_records = [
        (7, None, "north"),
        (8, generate_text(8, 50), None),
        (9, "1 2 3", "digits"),
    ]
    return train(make_documents_df(spark, labelled_records + invalid_records))


def predict_languages(spark, model, *texts):
    return identify_languages(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()


def letters(text: str) -> int:
    return sum(map(str.isalpha, text))


def test_recovers_known_language_proportions(spark, model):
    parts = {
        "south": generate_text(1, 120, "south"),
        "north": generate_text(2, 70),
        "east": generate_text(3, 20, "east"),
    }
    (row,) = predict_languages(spark, model, "\n".join(parts.values()))
    assert model.languages == ["east", "north", "south"] and row.languages == list(
        parts
    )
    total = sum(map(letters, parts.values()))
    assert row.proportions == pytest.approx(
        [letters(t) / total for t in parts.values()], abs=0.01
    )
    assert (row.lang_pred, row.score) == ("south", pytest.approx(row.proportions[0]))


def test_penalty_ignores_foreign_word_but_not_foreign_sentence(spark, model):
    word_row, sentence_row = predict_languages(
        spark,
        model,
        *[
            f"{generate_text(4, 300)} {generate_text(5, count, 'east')}"
            for count in (1, 8)
        ],
    )
    assert (word_row.languages, sentence_row.languages) == (
        ["north"],
        ["north", "east"],
    )


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(2).random((2, 60)).astype(np.float32) ** 4
    proportions, log_likelihoods = fit_proportions(
        likelihoods, np.array([20, 40]), np.ones((2, 2))
    )
    grid = np.linspace(0, 1, 1001)
    for doc_index, word_probs in enumerate(np.split(likelihoods, [20], axis=1)):
        grid_scores = np.log(
            np.outer(grid, word_probs[0]) + np.outer(1 - grid, word_probs[1])
        ).sum(axis=1)
        assert proportions[0, doc_index] == pytest.approx(
            grid[grid_scores.argmax()], abs=0.01
        )
        assert log_likelihoods[doc_index] == pytest.approx(grid_scores.max(), abs=0.01)


def test_handles_edge_case_rows(spark, model):
    wordless = [None, "", " 12 + 3 ", "\u0301\u0301", "😀"]
    texts = [
        *wordless,
        generate_text(6, 9).upper(),
        generate_text(6, 9).upper(),
        generate_text(7, 100_000, "east"),
    ]
    df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "score"
    )
    result_df = identify_languages(df, model, keep=["doc_id", "score"])
    assert "Exchange" not in get_physical_plan(result_df)
    assert [
        (row.lang_pred, round(row.score, 3), row.languages)
        for row in result_df.collect()
    ] == [
        *[("und", 0, [])] * len(wordless),
        *[("north", 1, ["north"])] * 2,
        ("east", 1, ["east"]),
    ]
    assert identify_languages(df.limit(0), model).collect() == []


def test_ties_break_by_name_and_empty_model_returns_undetermined(spark):
    tied_model = train(
        make_documents_df(spark, [(1, "abc", "second"), (2, "abc", "first")])
    )
    assert predict_languages(spark, tied_model, "abc")[0][1:3] == (
        "first",
        pytest.approx(0.5),
    )
    assert predict_languages(spark, train(make_documents_df(spark, [])), "abc")[0][
        1:
    ] == ("und", 0, [], [])


def test_train_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(language_mixture, "MAX_MODEL_CELLS", 1 << 16)
    with pytest.raises(ValueError, match="Too many languages"):
        train(make_documents_df(spark, [(1, "a", "one"), (2, "b", "two")]))


def test_held_out_accuracy(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_mixtures(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
