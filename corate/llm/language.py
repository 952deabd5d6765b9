"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a binary logistic classifier over
hashed byte n-grams. Loss-weighted decoding then picks the nearest codeword, weighting each bit by
its training accuracy for that language (Escalera, Pujol and Radeva, "On the decoding process in
ternary error-correcting output codes", 2010).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, desc, when

from corate.functions.hashing import deterministic_uniform
from corate.llm.arrays import (
    PIECE_BYTES,
    as_bytes,
    count_in_chunks,
    count_terms,
    row_indices,
    hellinger_normalize,
)
from corate.llm.columns import utf8_bytes
from corate.llm.tasks import with_arrow_columns
from corate.llm.training import Adam, sample_minibatches, sample_term_counts, sigmoid

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, ambiguous boolean, rejected boolean"
_LETTER = regex.compile(r"\p{L}")
_BUCKET_BITS = 12
_MAX_NGRAM_LENGTH = 3
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lowercases A-Z and maps ASCII non-letters to spaces.
_CASE_FOLD_TABLE = bytes(
    c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)
).lower()
# Up to this many languages, use an exhaustive code with one bit per binary split of the languages.
_MAX_EXHAUSTIVE_LANGUAGES = 6
_EXCERPT_WORDS = 12
_EPOCHS, _BATCH_ROWS, _LEAST_UPDATES = 6, 128, 200


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    ``codewords`` (1 or -1) and ``trust`` (decoding weights) have shape (n_languages, n_bits).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def chances(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities: a softmax over negative weighted losses."""
        margins = (hellinger_normalize(ngram_counts(texts)) @ self.weights).round(4)
        loss = sum(
            np.logaddexp(0, -bit * margins) @ (self.trust * (self.codewords == bit)).T
            for bit in (1, -1)
        )
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    docs_df: DataFrame,
    max_examples: int = 3000,
    seed: int = 42,
    max_languages: int = 1500,
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

    The classifiers are fitted on at most ``max_examples`` distinct texts, stratified equally by
    language. Each text is used once in full and once as an excerpt, so the model also handles short
    texts. If ``lang`` has more values than ``max_languages`` or ``max_examples``, only those with
    the most texts are kept, with ties broken by name. Texts in any other language are classified as
    the nearest known language.
    """
    labelled_df = docs_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER.pattern)
    )
    labelled_df = labelled_df.withColumn(
        "draw", deterministic_uniform(seed, "lang", "text")
    )
    lang_stats = labelled_df.groupBy("lang").agg(
        count_distinct("draw").alias("n"), F.min("draw")
    )
    lang_stats = sorted(
        lang_stats.orderBy(desc("n"), "lang").take(min(max_languages, max_examples))
    )
    languages = [row.lang for row in lang_stats]
    if len(lang_stats) < 2:
        empty_code = np.zeros((len(lang_stats), 0))
        return LanguageModel(
            languages, empty_code, np.zeros((2**_BUCKET_BITS, 0)), empty_code
        )

    lang_stats_df = docs_df.sparkSession.createDataFrame(
        [(*row, label) for label, row in enumerate(lang_stats)],
        ["lang", "n", "least", "label"],
    )
    # Make each language's minimum key negative so it sorts first and every language is sampled.
    scaled_key = col("draw") * col("n") * len(lang_stats) / max_examples
    sample_key = when(col("draw") == col("least"), col("draw") - 1).otherwise(
        scaled_key
    )
    candidates_df = labelled_df.join(broadcast(lang_stats_df), "lang").select(
        "text", "label", sample_key.alias("draw")
    )
    labels, counts = sample_term_counts(
        candidates_df, _count_full_and_excerpt_ngrams, max_examples
    )
    return _fit(
        languages, np.repeat(labels, 2), counts.reshape(2 * len(labels), -1), seed
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected`` columns.

    Predictions use the full ``text`` and no other column. A prediction is ambiguous if its score
    exceeds the second best by less than ``min_margin``; ties are broken by language name. Texts
    that are null or have no letters get ``und`` with a score of 0. Both cases are marked rejected.
    A model trained on no languages predicts ``und`` for every text and rejects only those without
    letters. An empty DataFrame yields no rows.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(column: pa.Array) -> tuple:
        texts = as_bytes(column)
        languages = broadcast_model.value.languages
        has_letter = np.array(
            [bool(_LETTER.search(text.decode(errors="replace"))) for text in texts]
        )
        probs = np.zeros((len(texts), len(languages) + 2))
        if languages:
            probs[has_letter, 2:] = broadcast_model.value.chances(texts)[has_letter]
        second_score, top_score = np.sort(probs, axis=1)[:, -2:].T
        predictions = np.array([UNDETERMINED] * 2 + languages, object)[
            probs.argmax(axis=1)
        ]
        ambiguous = (top_score > 0) & (top_score - second_score < min_margin)
        return predictions, top_score, ambiguous, ambiguous | ~has_letter

    return with_arrow_columns(
        docs_df, _RESULT_SCHEMA, predict_batch, utf8_bytes("text")
    )


def ngram_counts(texts: Sequence[bytes]) -> np.ndarray:
    """Count hashed byte 1- to 3-grams, collapsing each run of ASCII non-letters to one space."""
    return count_in_chunks(_count_ngrams, texts)


def _count_ngrams(texts: Sequence[bytes]) -> np.ndarray:
    # Separate texts with zero bytes so that no n-gram depends on an adjacent text.
    padding = bytes(_MAX_NGRAM_LENGTH - 1)
    normalized = [
        b" ".join([padding, *text.translate(_CASE_FOLD_TABLE).split(), b""])
        for text in texts
    ]
    byte_values = np.frombuffer(b"".join([*normalized, padding]), np.uint8)
    text_ids = row_indices([len(text) for text in normalized])
    ngrams = np.ones(len(text_ids), np.uint32)
    counts = 0
    for offset in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | byte_values[offset : offset + len(text_ids)]
        buckets = ngrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
        counts += count_terms(text_ids, buckets, len(texts), 2**_BUCKET_BITS)
    return counts


def design_codewords(n_languages: int, seed: int) -> np.ndarray:
    """Build a code matrix of 1 and -1 with one well-separated row per language.

    Uses an exhaustive code for a small number of languages. Otherwise, picks the random code with
    the largest minimum Hamming distance.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(2 * (np.arange(n_languages)[:, None] % 2) - 1.0, n_bits)
    pairs = np.triu_indices(n_languages, 1)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(candidates, key=lambda code: (code @ code.T)[pairs].max()).astype(
        np.int64
    )


def _count_full_and_excerpt_ngrams(texts: Sequence[bytes]) -> np.ndarray:
    excerpts = []
    for text in texts:
        start, length = divmod(zlib.crc32(text), _EXCERPT_WORDS)
        chunk_start = start % len(text) // PIECE_BYTES * PIECE_BYTES
        words = text[chunk_start : chunk_start + PIECE_BYTES].split() or [b""]
        excerpts.append(b" ".join(words[start % len(words) :][: length + 1]))
    return np.hstack([ngram_counts(texts), ngram_counts(excerpts)])


def _fit(
    languages: list[str], labels: np.ndarray, counts: np.ndarray, seed: int
) -> LanguageModel:
    codewords = design_codewords(len(languages), seed)
    features = hellinger_normalize(counts)
    targets = (codewords[labels] > 0).astype(np.float32)
    weights = np.zeros((features.shape[1], codewords.shape[1]), np.float32)
    n_updates = max(_LEAST_UPDATES, _EPOCHS * len(labels) // _BATCH_ROWS)
    optimiser = Adam([weights], rate=0.1, updates=n_updates)
    for indices in sample_minibatches(len(labels), _BATCH_ROWS, n_updates, seed):
        batch = features[indices]
        optimiser.step(
            [batch.T @ (sigmoid(batch @ weights) - targets[indices]) / len(indices)]
        )

    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, labels, (features @ weights > 0) == targets)
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    # Codewords differ in about half of their bits, so doubling puts the losses on a log-odds scale.
    return LanguageModel(
        languages, codewords, weights.astype(np.float64), 2 * decoding_weights
    )
