"""Document quality scoring by weighted k-nearest-neighbor voting in a latent semantic space."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col

from corate.functions.hashing import deterministic_uniform
from corate.llm.arrays import (
    as_bytes,
    count_in_chunks,
    count_terms,
    row_indices,
    hellinger_normalize,
    mix64,
    split_words,
    l2_normalize_rows,
)
from corate.llm.columns import utf8_bytes
from corate.llm.tasks import with_arrow_columns
from corate.llm.training import sample_term_counts
from corate.plans.scratch import materialize, scratch_scope

# Character classes, numbered from 1. Class 0 covers lowercase letters and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"()-",
    "!?",
)
_OTHER_CHAR_CLASS = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_TABLE = bytes(
    (
        0
        if code >= 0x80 or chr(code).islower()
        else next(
            (i for i, chars in enumerate(_CHAR_CLASSES, 1) if chr(code) in chars),
            _OTHER_CHAR_CLASS,
        )
    )
    for code in range(256)
)

# Feature group sizes: hashed words, character-class trigrams, and gaps between repeated bigrams.
_WORD_TERMS = 512
_SHAPE_TERMS = 8**3
_ECHO_TERMS = 16
# Unit vectors are quantized to multiples of 1/2048, so their dot products are exact in float32.
_QUANTIZATION_SCALE = 2048
_ROWS_PER_BLOCK = 128
# Cosine similarity is high between most prose documents. Votes are weighted by this power of it,
# so that a few close neighbors from a rare class outweigh the distant ones in the top k.
SHARPNESS = 16


@dataclass(frozen=True)
class LatentSpace:
    """LSA projection: IDF weights (``rarity``) and top TF-IDF singular vectors (``basis``)."""

    rarity: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, rank: int) -> LatentSpace:
        idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        tfidf = _apply_tfidf(counts, idf.astype(np.float32))
        _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
        return cls(idf.astype(np.float32), eigenvectors[:, -rank:].copy())

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Return unit vectors scaled by ``_QUANTIZATION_SCALE`` and rounded; zeros if empty."""
        vectors = l2_normalize_rows(_apply_tfidf(counts, self.rarity) @ self.basis)
        return np.rint(_QUANTIZATION_SCALE * vectors).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the embedded training ``vectors`` and their ``labels`` in [0, 1]."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's ``k`` nearest neighbors."""
        scores = np.full(len(vectors), self.labels.mean() if len(self.labels) else 0.5)
        k = min(k, len(self.labels))
        for start in range(0, len(vectors) if k else 0, _ROWS_PER_BLOCK):
            cosines = vectors[start : start + _ROWS_PER_BLOCK] @ self.vectors.T
            kth_cosine = np.partition(cosines, -k, axis=1)[:, -k, None]
            rows, neighbors = np.nonzero(cosines >= np.maximum(kth_cosine, 1))
            weights = (
                cosines[rows, neighbors].astype(np.float64) / _QUANTIZATION_SCALE**2
            ) ** SHARPNESS
            weight_sums, label_sums = (
                np.bincount(rows, w)
                for w in (weights, weights * self.labels[neighbors])
            )
            scored_rows = np.flatnonzero(weight_sums)
            scores[start + scored_rows] = (
                label_sums[scored_rows] / weight_sums[scored_rows]
            )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    rank: int = 32,
    seed: int = 42,
) -> QualityModel:
    """Fit a model on the ``docs`` that have a ``quality`` of 0 or 1 in ``labels``, by ``doc_id``.

    Training uses a random sample of at most ``max_examples`` rows, which bounds the data collected
    and broadcast. Other label values, null ids and null texts are ignored. Multiple labels for the
    same id are averaged.
    """
    with scratch_scope(docs.sparkSession):
        sampled_labels = materialize(
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(deterministic_uniform(seed, "doc_id"))
            .limit(max_examples)
        )
        examples = (
            docs.select("doc_id", "text")
            .dropna()
            .join(broadcast(sampled_labels), "doc_id")
        )
        training_df = examples.withColumn(
            "draw", deterministic_uniform(seed, "text", "label")
        )
        example_labels, counts = sample_term_counts(
            training_df, term_counts, max_examples
        )
    space = LatentSpace.fit(counts, rank)
    return QualityModel(space, space.embed(counts), example_labels)


def score_quality(docs: DataFrame, model: QualityModel, k: int = 15) -> DataFrame:
    """Add a ``score`` in [0, 1]: the similarity-weighted mean label of the ``k`` nearest neighbors.

    Each full ``text`` is compared with every training example. Ties with the k-th neighbor are
    included, and examples without a positive cosine similarity are excluded. A text with no
    neighbors, such as a null or empty one, gets the mean label, or 0.5 if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            broadcast_model.value.vote(
                broadcast_model.value.space.embed(term_counts(as_bytes(texts))), k
            )
        ]

    return with_arrow_columns(docs, "score double", score_batch, utf8_bytes("text"))


def term_counts(texts: Sequence[bytes]) -> np.ndarray:
    """Count hashed words, character-class trigrams and repeated-bigram gaps for each text."""
    return count_in_chunks(_count_feature_groups, texts)


def _count_feature_groups(texts: Sequence[bytes]) -> np.ndarray:
    words = split_words(texts)
    word_rows = row_indices(np.diff(words.bounds))
    hashes = words.hashes()

    char_classes = b"\n\n".join([b"", *texts, b""]).translate(_CHAR_CLASS_TABLE)
    char_classes = np.frombuffer(char_classes, np.uint8).astype(np.uint16)
    trigrams = char_classes[:-2] << 6 | char_classes[1:-1] << 3 | char_classes[2:]
    trigram_rows = row_indices([len(text) + 2 for text in texts])

    bigram_ends = np.flatnonzero(word_rows[1:] == word_rows[:-1]) + 1
    bigrams = mix64(hashes[bigram_ends - 1]) + hashes[bigram_ends]
    order = np.argsort(bigrams, kind="stable")
    bigram_ends = bigram_ends[order]
    bigrams = bigrams[order]
    is_repeat = (bigrams[1:] == bigrams[:-1]) & (np.diff(word_rows[bigram_ends]) == 0)
    gap_bins = np.zeros(len(hashes), np.int64)
    gap_bins[bigram_ends[1:][is_repeat]] = np.minimum(
        np.frexp(np.diff(bigram_ends)[is_repeat])[1], _ECHO_TERMS - 1
    )

    feature_groups = [
        count_terms(
            word_rows, hashes % np.uint64(_WORD_TERMS), len(texts), _WORD_TERMS
        ),
        count_terms(trigram_rows, trigrams, len(texts), _SHAPE_TERMS),
        count_terms(word_rows, gap_bins, len(texts), _ECHO_TERMS),
    ]
    return np.hstack(feature_groups) * (np.diff(words.bounds) > 0)[:, None]


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply TF-IDF weights, normalizing each feature group so that all three contribute equally."""
    split_points = [_WORD_TERMS, _WORD_TERMS + _SHAPE_TERMS]
    groups = zip(np.split(counts, split_points, axis=1), np.split(idf, split_points))
    return np.hstack(
        [
            l2_normalize_rows(hellinger_normalize(group) * group_idf)
            for group, group_idf in groups
        ]
    )
