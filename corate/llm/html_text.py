"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM classifies a page's leaf blocks, each encoded as a vector of its tag path, DOM
position and hashed words, so every prediction can use the whole page as context (Leonhardt, Anand
and Khosla, "Boilerplate removal using a neural sequence labeling model", 2020).
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Sequence
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.hashing import deterministic_uniform
from corate.llm.arrays import (
    as_bytes,
    count_terms,
    row_indices,
    hellinger_normalize,
    split_words,
)
from corate.llm.columns import utf8_bytes
from corate.llm.html_blocks import (
    BOILERPLATE_MASK,
    HINTS,
    FLAGS,
    TextBlock,
    extract_text_blocks,
)
from corate.llm.html_layouts import SyntheticPage
from corate.llm.lstm import BiLstm
from corate.llm.tasks import with_arrow_columns
from corate.llm.training import Adam, sample_distinct_rows, sample_minibatches

_N_SETTINGS, _WORD_BUCKETS = 12, 32
_CELLS, _BATCH_PAGES, _UPDATES = 24, 32, 600
# Training dropout rates for word features (per block) and each hint type (per page).
_WORD_DROPOUT, _HINT_DROPOUT = 0.5, 0.05
_HINT_COLUMNS = [list(FLAGS).index(name) for name in HINTS]
# Limits on the filler words taken from each sampled page for the synthetic layouts.
_WORDS_PER_PAGE, _LONGEST_WORD = 200, 100
_EXAMPLE_SCHEMA = "features binary, labels array<float>, words array<string>"
_SENTENCE_ENDS = tuple('.!?…"”。')
# Seed vocabulary, so layouts can be generated even when the sampled pages contain no words.
_PLACEHOLDER_WORDS = (
    "lorem ipsum dolor sit amet consectetur adipiscing elit sed do tempor".split()
)
_DEFINITE_BOILERPLATE_MASK = FLAGS["nav"] | FLAGS["aside"] | FLAGS["footer"]


def fit_block_labeller(
    pages_df: DataFrame,
    max_examples: int = 200,
    n_layouts: int = 1500,
    seed: int = 42,
    max_blocks: int = 200,
) -> BiLstm:
    """Train on up to ``max_examples`` pages and ``n_layouts`` synthetic pages using their words.

    Pages of any size can be sampled. Each is parsed in full on an executor, and blocks are labelled
    only where the markup is unambiguous. A window of at most ``max_blocks`` blocks around a random
    labelled block is collected to the driver as fixed-size feature vectors.
    """

    def build_examples(column: pa.Array) -> tuple:
        return tuple(
            zip(
                *(
                    _build_training_example(page, max_blocks)
                    for page in as_bytes(column)
                )
            )
        )

    sample_key = deterministic_uniform(seed, "html") * pages_df.count() / max_examples
    sampled_df = sample_distinct_rows(
        pages_df.select(utf8_bytes("html").alias("data"), sample_key.alias("draw"))
    )
    examples_df = with_arrow_columns(
        sampled_df, _EXAMPLE_SCHEMA, build_examples, "data"
    ).drop("data")
    examples, words = [], list(_PLACEHOLDER_WORDS)
    for row in examples_df.orderBy("draw").limit(max_examples).collect():
        words += row.words
        if row.labels:
            features = np.frombuffer(row.features, np.float32).reshape(
                len(row.labels), -1
            )
            examples.append((features, row.labels))
    for i in range(n_layouts):
        layout = SyntheticPage(words, seed * n_layouts + i)
        blocks = extract_text_blocks(layout.html)
        labels = [block.text in layout.article for block in blocks]
        examples.append((extract_block_features([blocks]), labels))
    return train_block_labeller(examples, seed)


def train_block_labeller(
    examples: Sequence[tuple[np.ndarray, Sequence[float]]], seed: int = 42
) -> BiLstm:
    """Train on per-page ``extract_block_features`` output and block labels.

    Labels are 1 (main text), 0 (boilerplate) or NaN (unknown).
    """
    features, labels = zip(*((x, np.array(y, np.float32)) for x, y in examples))
    lengths = np.array([len(page_labels) for page_labels in labels])
    model = BiLstm.random(features[0].shape[1], _CELLS, seed)
    optimiser = Adam(model.parameters, rate=0.03, updates=_UPDATES)
    uniform = np.random.default_rng(seed).random
    for indices in sample_minibatches(len(examples), _BATCH_PAGES, _UPDATES, seed):
        batch, targets = (
            np.concatenate([arrays[i] for i in indices])
            for arrays in (features, labels)
        )
        batch[uniform(len(batch)) < _WORD_DROPOUT, -_WORD_BUCKETS:] = 0
        hint_mask = uniform((len(indices), len(HINTS))) >= _HINT_DROPOUT
        batch[:, _HINT_COLUMNS] *= hint_mask[row_indices(lengths[indices])]
        optimiser.step(model.gradients(batch, lengths[indices], targets))
    return model


def extract_main_text(pages_df: DataFrame, model: BiLstm) -> DataFrame:
    """Add a ``text`` column of the ``html`` blocks classified as main text, joined by blank lines.

    The whole page is parsed. Scripts, styles, the title and hidden elements are always excluded.
    Null, empty and boilerplate-only pages yield an empty string, and an empty DataFrame yields no
    rows. Malformed markup is parsed on a best-effort basis.
    """

    def extract_batch(column: pa.Array) -> list[list[str]]:
        parsed_pages = [_parse_page(page) for page in as_bytes(column)]
        lengths = np.array([len(blocks) for blocks in parsed_pages])
        predictions = iter(
            model.logits(extract_block_features(parsed_pages), lengths) > 0
        )
        main_blocks = (
            compress(blocks, list(islice(predictions, len(blocks))))
            for blocks in parsed_pages
        )
        return [["\n\n".join(block.text for block in blocks) for blocks in main_blocks]]

    return with_arrow_columns(
        pages_df, "text string", extract_batch, utf8_bytes("html")
    )


def extract_block_features(pages: Sequence[list[TextBlock]]) -> np.ndarray:
    """Return one feature row per block: path flags, context, length and hashed word counts."""
    blocks = list(chain.from_iterable(pages))
    paths = np.array([block.path for block in blocks], np.int64)
    flags = paths[:, None] >> np.arange(len(FLAGS)) & 1
    context = np.array(
        [row for page in pages for row in _context_features(page)], np.float32
    )
    words = split_words([block.text.lower().encode() for block in blocks])
    n_words = np.diff(words.bounds)
    buckets = words.hashes() % np.uint64(_WORD_BUCKETS)
    counts = count_terms(row_indices(n_words), buckets, len(blocks), _WORD_BUCKETS)
    log_length = np.log1p(n_words)[:, None] / 3
    parts = [
        flags,
        context.reshape(len(blocks), _N_SETTINGS),
        log_length,
        0.3 * hellinger_normalize(counts),
    ]
    return np.hstack(parts, dtype=np.float32)


def _context_features(blocks: list[TextBlock]) -> list[tuple[float, ...]]:
    """Compute each block's features relative to the previous block, headline and main container.

    The main container is the parent element with the most non-link text.
    """
    if not blocks:
        return []
    parents = [block.box.parent or block.box for block in blocks]
    main_container = max(parents, key=lambda element: element.prose)
    title_indices = [i for i, block in enumerate(blocks) if block.path & FLAGS["title"]]
    title_idx = max((i for i in title_indices if i < main_container.last), default=None)
    title_span = (
        range(parents[title_idx].first, parents[title_idx].last)
        if title_idx is not None
        else ()
    )
    rows, prev_depth = [], 0
    for i, (block, parent) in enumerate(zip(blocks, parents)):
        rows.append(
            (
                block.link_share,
                block.text.endswith(_SENTENCE_ENDS),
                min(prev_depth - block.fork, 4) / 2,
                min(block.box.depth - block.fork, 4) / 2,
                i > 0 and parent is parents[i - 1],
                parent.prose / max(main_container.prose, 1),
                (parent.last - parent.first) / len(blocks),
                parent is main_container,
                main_container.first <= i < main_container.last,
                title_idx is not None and i >= title_idx,
                title_idx is not None and parent is parents[title_idx],
                i in title_span,
            )
        )
        prev_depth = block.box.depth
    return rows


def _parse_page(page: bytes) -> list[TextBlock]:
    return extract_text_blocks(page.decode(errors="replace"))


def _build_training_example(
    page: bytes, max_blocks: int
) -> tuple[bytes, list[float], list[str]]:
    """Return features and labels for a window of blocks, plus words sampled from the whole page."""
    blocks = _parse_page(page)
    rng = random.Random(zlib.crc32(page))
    labels, words = (
        _labels_from_markup(blocks),
        " ".join(block.text for block in blocks).split(),
    )
    words = [
        word[:_LONGEST_WORD]
        for word in rng.sample(words, min(len(words), _WORDS_PER_PAGE))
    ]
    if not (labelled_indices := np.flatnonzero(np.isfinite(labels)).tolist()):
        return b"", [], words
    start = max(
        0, min(rng.choice(labelled_indices) - max_blocks // 2, len(blocks) - max_blocks)
    )
    window = slice(start, start + max_blocks)
    return extract_block_features([blocks])[window].tobytes(), labels[window], words


def _labels_from_markup(blocks: list[TextBlock]) -> list[float]:
    """Derive weak labels from the markup.

    Blocks under nav, aside or footer tags get 0, plain-text children of the article that contains
    the headline get 1, and all others get NaN.
    """
    headline = next((block for block in blocks if block.path & FLAGS["title"]), None)
    article = headline.box.parent if headline else None

    def label_block(block: TextBlock) -> float:
        if block.path & _DEFINITE_BOILERPLATE_MASK:
            return 0
        is_child = (
            article is not None
            and article.tag == "article"
            and block.box.parent is article
        )
        is_plain = (
            block.box.tag != "div"
            and block.link_share < 0.5
            and not block.path & BOILERPLATE_MASK
        )
        return 1 if is_child and is_plain else np.nan

    return [label_block(block) for block in blocks]
