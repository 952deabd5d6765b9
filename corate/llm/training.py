"""Utilities for sampling bounded training sets from a corpus and fitting small models."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corate.llm.arrays import as_bytes
from corate.llm.columns import deduplicate_by_key, utf8_bytes
from corate.llm.tasks import with_arrow_columns


class Adam:
    """Adam optimizer whose learning rate decays linearly to 0 over ``updates`` steps."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, updates: int):
        self._parameters = parameters
        self._rate = rate
        self._updates = updates
        self._done = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place."""
        rate = self._rate * (1 - self._done / self._updates)
        self._done += 1
        rate *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-5)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sample_minibatches(
    n_rows: int, batch_size: int, n_batches: int, seed: int
) -> Iterator[np.ndarray]:
    """Generate ``n_batches`` random minibatches of up to ``batch_size`` distinct row indices."""
    rng = np.random.default_rng(seed)
    return (
        rng.choice(n_rows, min(batch_size, n_rows), replace=False)
        for _ in range(n_batches)
    )


def sample_distinct_rows(df: DataFrame) -> DataFrame:
    """Keep the rows where ``draw`` is below 1 and deduplicate them on that column.

    The caller sets ``draw`` to a content hash, scaled so that roughly the desired number of rows
    fall below 1. Duplicates then count once, most rows are filtered out during the scan, and the
    sample does not depend on partitioning.
    """
    return deduplicate_by_key(df.filter(col("draw") < 1), "draw")


def sample_term_counts(
    df: DataFrame, count_terms: Callable[[Sequence[bytes]], np.ndarray], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``label`` and ``text`` term counts for up to ``limit`` sampled rows.

    Rows are sampled with ``sample_distinct_rows``. Terms are counted on the executors, so the
    amount of data collected to the driver does not grow with text length.
    """

    def count_and_compress(texts: pa.Array) -> list[list[bytes]]:
        return [
            [
                zlib.compress(row, 1)
                for row in count_terms(as_bytes(texts)).astype(np.int32)
            ]
        ]

    counts_df = with_arrow_columns(
        sample_distinct_rows(df),
        "counts binary",
        count_and_compress,
        utf8_bytes("text"),
    )
    sample = (
        counts_df.select("draw", "label", "counts")
        .orderBy("draw")
        .limit(limit)
        .collect()
    )
    counts = np.empty((len(sample), count_terms([b"a"]).shape[1]), np.int32)
    for row, example in zip(counts, sample):
        row[:] = np.frombuffer(zlib.decompress(example.counts), np.int32)
    return np.array([example.label for example in sample]), counts
