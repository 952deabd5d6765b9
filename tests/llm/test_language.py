import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from corate.llm import fit_language_model, identify_languages
from corate.llm.language import LanguageModel, design_codewords, ngram_counts
from corate.llm.queries import language_predictions
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    load_sample_rows,
    add_conflicting_columns,
)
from tests.support import to_tuples

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages, each with a distinct alphabet that overlaps those of adjacent languages.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzαβγδ"[3 * n : 3 * n + 6] for n in range(9)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(40, n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    rows += [rows[0]] * 500 + [(None, "ghost"), ("123", "ghost"), ("unlabelled", None)]
    return fit_language_model(
        add_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA), "label"),
        400,
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = dict(load_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.ambiguous for row in rows]) < 0.01


def test_identifies_each_language_using_full_text(spark, model):
    assert model.languages == sorted(ALPHABETS)
    rows = [(prose(30, 99, alphabet), lang) for lang, alphabet in ALPHABETS.items()]
    rows.append(
        (f"{prose(2000, 1, ALPHABETS['l0'])} {prose(50_000, 2, ALPHABETS['l5'])}", "l5")
    )
    predictions = identify_languages(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def reference_probabilities(model, text):
    """Compute language probabilities naively from n-gram counts and weighted codeword losses."""
    words = re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
    padded = b" ".join([b"\0\0", *words, b"\0\0"])
    ngrams = (
        padded[start : start + n] for start in range(len(padded) - 2) for n in (1, 2, 3)
    )
    codes = (int.from_bytes(b"\1" + ngram, "big") for ngram in ngrams)
    counts = Counter(code * 0x9E3779B1 % 2**32 >> 20 for code in codes)
    margins = sum(
        model.weights[bucket] * math.sqrt(n / counts.total())
        for bucket, n in counts.items()
    )
    likelihoods = [
        math.exp(
            -sum(
                w * math.log1p(math.exp(-b * m))
                for w, b, m in zip(bit_weights, bits, margins)
            )
        )
        for bit_weights, bits in zip(model.trust, model.codewords)
    ]
    return {
        language: likelihood / sum(likelihoods)
        for language, likelihood in zip(model.languages, likelihoods)
    }


def test_predictions_and_scores_match_reference(spark, model):
    alphabet = "".join(ALPHABETS.values())
    rows = [
        (n, prose(1 + n % 7, n, alphabet[n : n + 12]).title() + ", 1.")
        for n in range(40)
    ]
    for row in identify_languages(
        spark.createDataFrame(rows, TEXT_SCHEMA), model
    ).collect():
        probabilities = reference_probabilities(model, row.text)
        *_, second_best, best = sorted(probabilities.values())
        assert (probabilities[row.lang_pred], row.score) == pytest.approx(
            (best, best), abs=1e-3
        )
        assert row.ambiguous == (best - second_best < 0.2)


def test_learns_all_1001_languages_unless_max_languages_is_set(spark):
    def make_text(lang_index, seed):
        return prose(
            12, seed, "".join(chr(0x4E00 + 5 * lang_index + n) for n in range(5))
        )

    rows = [
        (make_text(n, seed), f"l{n:04}")
        for n in range(1001)
        for seed in range(1 + (n > 997))
    ]
    train_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    assert (
        fit_language_model(train_df, max_languages=4).languages
        == "l0000 l0998 l0999 l1000".split()
    )
    full_model = fit_language_model(train_df)
    held_out_df = spark.createDataFrame(
        [(make_text(n, 9), f"l{n:04}") for n in range(1001)], LABELLED_SCHEMA
    )
    assert len(full_model.languages) == 1001
    assert (
        identify_languages(held_out_df, full_model).filter("lang_pred = lang").count()
        > 950
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = add_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, TEXT_SCHEMA), "Score", "lang_pred"
    )
    rows = identify_languages(docs_df, model).collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert (
                row.lang_pred in ALPHABETS
                and 0 < row.score <= 1
                and row["a.b"] == "extra"
            )
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_tie_is_ambiguous_and_resolves_to_first_language(spark):
    codewords = design_codewords(3, seed=0)
    zero_weight_model = LanguageModel(
        ["a", "b", "c"], codewords, np.zeros((4096, 3)), np.ones((3, 3))
    )
    predictions_df = identify_languages(
        spark.createDataFrame([(1, "word")], TEXT_SCHEMA), zero_weight_model
    )
    assert to_tuples(predictions_df) == [
        (1, "word", "a", pytest.approx(1 / 3), True, True)
    ]


@pytest.mark.parametrize(
    "labelled, answer", [([], ("und", 0)), ([("one", "xx")], ("xx", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, labelled, answer):
    trivial_model = fit_language_model(spark.createDataFrame(labelled, LABELLED_SCHEMA))
    docs_df = spark.createDataFrame([(1, "word")], TEXT_SCHEMA)
    assert to_tuples(identify_languages(docs_df, trivial_model)) == [
        (1, "word", *answer, False, False)
    ]
    assert identify_languages(docs_df.limit(0), trivial_model).count() == 0


@pytest.mark.parametrize("n_languages", [4, 6, 7, 100])
def test_codewords_correct_single_bit_errors(n_languages):
    codewords = design_codewords(n_languages, seed=0)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)
    assert hamming_distances[np.triu_indices(n_languages, 1)].min() >= 3


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    assert (
        ngram_counts([b"left", b"Own text", b""])[1] == ngram_counts([b"own, text"])
    ).all()
