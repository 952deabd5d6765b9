import re
import zlib
from collections import Counter

import numpy as np
import pytest

from corate.llm import (
    apply_quality_rules,
    fit_quality_model,
    order_rules,
    score_quality,
)
from corate.llm.arrays import split_words
from corate.llm.quality_rules import (
    BASE_MEASURES,
    DEFAULT_RULES,
    Rule,
    TextStats,
    order_rules_by_efficiency,
)
from corate.llm.quality_votes import SHARPNESS, QualityModel, term_counts
from corate.llm.queries import quality_rule_verdicts, quality_scores
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    load_sample_rows,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, to_tuples

LABEL_SCHEMA = "doc_id long, quality int"
CLEAN_WORDS = prose(100, seed=1).split()
# Deliberately low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "few_words": " ".join(CLEAN_WORDS[:49]),
    "repeated_phrases": " ".join(CLEAN_WORDS * 2),
    "symbols": " | ".join(CLEAN_WORDS),
    "repeated_lines": " ".join(CLEAN_WORDS) + "\nsame" * 9,
    "word_length": " ".join(word * 9 for word in CLEAN_WORDS),
    "capitals": " ".join(CLEAN_WORDS).upper(),
    "bullets": "".join(f"• {word}\n" for word in CLEAN_WORDS),
    "ellipses": "...\n".join(CLEAN_WORDS),
    "letterless_words": " 12 ".join(CLEAN_WORDS),
    "dominant_word": " buy ".join(CLEAN_WORDS),
}


def reference_metrics(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    counts = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated), failed


def test_rules_filter_low_quality_documents_in_sample_corpus(spark, medium_dir):
    rows = quality_rule_verdicts(spark, medium_dir).collect()
    texts = load_sample_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:-1] for row in rows], [(i, *reference_metrics(text)) for i, text in texts]
    )
    assert not any(row.kept and row.base_failed for row in rows)
    failures = {
        i: [rule.fails(TextStats(text.encode())) for rule in DEFAULT_RULES]
        for i, text in texts
    }
    assert all(row.kept != any(failures[row.doc_id]) for row in rows)
    labels = dict(load_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    base_passed = [row for row in rows if not row.base_failed]
    assert (
        np.mean([row.kept for row in base_passed if labels.get(row.doc_id) == 1]) > 0.98
    )
    assert (
        np.mean([row.kept for row in base_passed if labels.get(row.doc_id) == 0]) < 0.1
    )


def test_rules_handle_edge_cases_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a a a a"), (2, "x\n \nx\n \nx\r\n")]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), "kept", "n_words", "fails"
    )
    result_df = apply_quality_rules(docs, order_rules(docs), BASE_MEASURES)
    expected = [
        (*reference_metrics(text), not reference_metrics(text)[-1]) for _, text in rows
    ]
    assert to_tuples(result_df.select(*BASE_MEASURES, "kept")) == expected
    assert order_rules(docs.limit(0)) == list(DEFAULT_RULES)
    assert apply_quality_rules(docs.limit(0), DEFAULT_RULES).count() == 0


@pytest.mark.parametrize("rule", DEFAULT_RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert rule.fails(TextStats(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not rule.fails(TextStats(" ".join(CLEAN_WORDS).encode()))


def test_cascade_runs_cheap_rules_first_and_short_circuits(spark):
    slow_rule = Rule("slow", lambda stats: sum(range(50_000)) > 0 and stats.n_words < 6)
    noop_rule = Rule("idle", lambda stats: False)
    fast_rule = Rule("quick", lambda stats: stats.n_words < 3)
    docs = spark.createDataFrame(
        [(n, "word " * (n % 10)) for n in range(100)], TEXT_SCHEMA
    )
    assert order_rules(docs, [noop_rule, slow_rule, fast_rule]) == [
        fast_rule,
        slow_rule,
        noop_rule,
    ]
    zero_division_rule = Rule("fragile", lambda stats: 1 / stats.n_words < 0)
    assert (
        apply_quality_rules(docs, [fast_rule, zero_division_rule])
        .filter("kept")
        .count()
        == 70
    )


def test_redundant_rule_is_ordered_last():
    outcomes = {
        (True, True, False): 50,
        (False, False, True): 5,
        (False, False, False): 45,
    }
    assert order_rules_by_efficiency(outcomes, [1.0, 2.0, 3.0]) == [0, 2, 1]


def test_quality_model_held_out_accuracy(spark, medium_dir):
    labels = dict(load_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, medium_dir).collect()
    assert len(rows) == len(load_sample_rows(medium_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_knn_votes_match_brute_force():
    rng = np.random.default_rng(0)
    examples, vectors = rng.integers(-2, 3, (2, 300, 4)).astype(np.float32)
    labels = rng.integers(0, 2, 300).astype(float)
    for vector, score in zip(
        vectors, QualityModel(None, examples, labels).vote(vectors, k=7)
    ):
        cosines = examples @ vector.astype(float)
        weights = cosines**SHARPNESS * (cosines >= sorted(cosines)[-7]) * (cosines > 0)
        expected = (
            np.average(labels, weights=weights) if weights.any() else labels.mean()
        )
        assert score == pytest.approx(expected)


def reference_term_counts(text: bytes) -> list[np.ndarray]:
    """Naively count hashed words, character-class trigrams and bigram repeat distances."""
    patterns = (
        rb"[a-z\x80-\xff]",
        b"[A-Z]",
        b"[0-9]",
        b"[ \t]",
        b"[\n\r]",
        b"[.,;:'\"()-]",
        b"[!?]",
    )
    padded = b"\n\n" + text + b"\n\n"
    class_by_byte = {
        byte: n
        for n, pattern in enumerate(patterns)
        for (byte,) in re.findall(pattern, padded)
    }
    classes = [class_by_byte.get(byte, 7) for byte in padded]
    class_trigrams = [
        64 * a + 8 * b + c for a, b, c in zip(classes, classes[1:], classes[2:])
    ]
    words = text.split()
    last_seen = {}
    distance_buckets = [0]
    for pos, bigram in enumerate(zip(words, words[1:])):
        distance_buckets.append((pos - last_seen.get(bigram, pos)).bit_length())
        last_seen[bigram] = pos
    word_buckets = [int(split_words([word]).hashes()[0]) % 512 for word in words]
    feature_groups = (word_buckets, 512), (class_trigrams, 512), (distance_buckets, 16)
    return [np.bincount(terms, minlength=size) for terms, size in feature_groups]


def test_end_to_end_scores_match_brute_force(spark):
    texts = [
        f"{noise[: 20 * n]} {prose(3 + n, n)}"
        for n, noise in enumerate([*LOW_QUALITY_TEXTS.values()] * 4)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA)
    labels = np.arange(30) % 3 // 2
    labels_df = spark.createDataFrame(list(enumerate(labels.tolist())), LABEL_SCHEMA)
    model = fit_quality_model(docs, labels_df, rank=8)

    def normalize(vector):
        return vector / np.linalg.norm(vector)

    doc_terms = [reference_term_counts(text.encode()) for text in texts]
    idfs = [
        1 + np.log(31 / (1 + np.count_nonzero(counts, axis=0)))
        for counts in zip(*doc_terms[:30])
    ]
    tfidf = np.array(
        [
            np.hstack([normalize(tf**0.5 * idf) for tf, idf in zip(counts, idfs)])
            for counts in doc_terms
        ]
    )
    vectors = np.array(
        [normalize(row) for row in tfidf @ np.linalg.svd(tfidf[:30])[2][:8].T]
    )
    weights = np.maximum(vectors @ vectors[:30].T, 0) ** SHARPNESS
    scores = [
        score
        for (score,) in to_tuples(score_quality(docs, model, k=30).select("score"))
    ]
    assert scores == pytest.approx(weights @ labels / weights.sum(axis=1), abs=0.01)
    assert np.ptp(scores) > 0.2


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rows = [(n, prose(60, n).replace(" ", " " if n % 2 else "### ")) for n in range(40)]
    label_rows = [(n, n % 2) for n in range(30)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9001, 1),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows + EDGE_CASE_ROWS, TEXT_SCHEMA),
        "score",
        "quality",
        "label",
    )
    model = fit_quality_model(
        docs, spark.createDataFrame(label_rows, LABEL_SCHEMA), max_examples=20
    )
    assert 19 <= len(model.vectors) <= 20
    scores = [
        score for (score,) in to_tuples(score_quality(docs, model, k=3).select("score"))
    ]
    assert scores[:43] == [0, 1] * 20 + [model.labels.mean()] * 3
    assert len(scores) == 40 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )


def test_scoring_handles_empty_labels_and_documents(spark):
    docs = spark.createDataFrame([(1, "word")], TEXT_SCHEMA)
    model = fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert to_tuples(score_quality(docs, model)) == [(1, "word", 0.5)]
    assert score_quality(docs.limit(0), model).count() == 0


def test_term_counts_are_independent_of_other_texts_in_batch():
    text = b"a b extraordinarily a b"
    assert (term_counts([b"a b", text, b"b a"])[1] == term_counts([text])).all()
