"""Synthetic documents and helpers for loading the sample tables as plain Python objects."""

from __future__ import annotations

import os
import random
import re
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "12 34 !!"),
    (9005, "Ünï\x00cödé ΑΣ 漢字 🙂 e\u0301 no\xa0break\u2028line"),
    (9006, prose(30_000, seed=1)),
    (9007, prose(90, seed=2)),
    (9007, prose(90, seed=2)),
    (9007, prose(90, seed=3)),
    (None, prose(80, seed=4)),
    (None, None),
    (-(2**63), "x" * 3000),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def add_conflicting_columns(df, *names: str):
    """Add string columns with the given names, operator-internal names and a dotted name."""
    names = (
        *names,
        "row",
        "data",
        "key",
        "draw",
        "digest",
        "salt",
        "place",
        "identity",
        "a.b",
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@cache
def library(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids
