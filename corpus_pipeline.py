"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of name. Each stage processes texts
of any length without truncation and accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif, size, struct, when

from corate.llm.bpe import encode_texts
from corate.llm.language import UNDETERMINED, fit_language_model, identify_languages
from corate.llm.mixing import mix_sources
from corate.llm.queries import read_corpus_table
from corate.llm.repeats import cut_passages
from corate.llm.simhash import drop_near_duplicates
from corate.plans.scratch import materialize, replace_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or have an ambiguous language; fill null ``lang``.

    Long texts are classified in full, and duplicate rows get the same result. Other columns are
    preserved, even if their names collide with internal columns.
    """
    nested_df = docs.select(struct("*").alias("doc"), "text")
    accepted = identify_languages(nested_df, fit_language_model(docs)).filter(
        ~col("rejected")
    )
    lang = coalesce("doc.lang", nullif("lang_pred", lit(UNDETERMINED)))
    return accepted.select(col("doc").withField("lang", lang).alias("doc")).select(
        "doc.*"
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest id in each group.

    Identical rows count as duplicates, as do all texts with no words, including nulls. Long texts
    are fingerprinted in full. Other columns are preserved, even if their names collide with
    internal columns.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of over 50 words, or of 400 bytes.

    ``n_chars`` is updated, and a document is dropped if only a fragment of it remains. Null and
    empty texts are unchanged, and duplicate rows get the same result. Long texts are searched in
    full. Other columns are preserved, even if their names collide with internal columns.
    """
    nested_df = docs.select(
        struct("*").withField("text", lit("")).alias("doc"), "doc_id", "text"
    )
    n_chars = when(col("n_removed") == 0, col("doc.n_chars")).otherwise(length("text"))
    doc = col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        cut_passages(nested_df)
        .filter("NOT is_remnant")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 1, 2 and 3.

    Upsampled copies keep their ``doc_id``. A null source is treated as a separate source, and texts
    with no words are dropped. Long texts are counted in full, and duplicate rows are counted
    together. Other columns are preserved, even if their names collide with internal columns.
    """
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and ``decoded`` text. A null text has no ids.

    Long texts are encoded in full, and every duplicate row is encoded. Of the input columns, only
    ``doc_id``, ``lang`` and ``source`` are preserved.
    """
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), decode=True)
    return encoded.drop("text").withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(first_stage(spark, read_corpus_table(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
