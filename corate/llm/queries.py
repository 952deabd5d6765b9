"""Predefined queries over a directory with the tables ``documents``, ``labels``, ``pages`` and
``embeddings``. Each query applies one operator to a full table and returns row-level results.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    crc32,
    inline,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from corate.llm.arrays import to_list_array, from_list_array
from corate.llm.bpe import encode_texts
from corate.llm.columns import join_with_spaces
from corate.llm.html_text import extract_main_text, fit_block_labeller
from corate.llm.language import fit_language_model, identify_languages
from corate.llm.mixing import with_copy_counts
from corate.llm.packing import pack_documents
from corate.llm.quality_rules import BASE_MEASURES, apply_quality_rules, order_rules
from corate.llm.quality_votes import fit_quality_model, score_quality
from corate.llm.range_coder import checksum
from corate.llm.repeats import cut_passages, remove_repeats, repeat_groups
from corate.llm.simhash import near_duplicate_groups
from corate.llm.tasks import with_arrow_columns
from corate.llm.token_files import read_token_files, write_token_files
from corate.llm.top_scores import top_inner_products
from corate.plans.scratch import materialize, resolve_output_folder

END_ID = 1
PACKED_END_ID = 2
QUERY_ID_STEP = 50
QUALITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``data_dir/name.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near-duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 1, 2 and 3."""
    copy_counts = with_copy_counts(read_corpus_table(spark, data_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_labeller(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files and return each document's location, length and checksum."""
    output_dir = resolve_output_folder(spark, output)
    write_token_files(read_corpus_table(spark, data_dir), output_dir, END_ID)
    return read_token_files(spark, output_dir, with_ids=False)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for every 50th id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` fifth from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_texts(docs, decode=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(join_with_spaces("ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400 bytes or more, returning removal stats and a hash of the remainder.

    The output also includes the removed ``spans`` and the cleaned ``text``. Fifty words are often
    under 400 bytes, so a second pass removes from ``text`` every occurrence of any passage of over
    fifty words that is still duplicated. ``n_cut`` is the total bytes removed by both passes.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    stats = struct(
        (F.length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )
    deduplicated = materialize(
        remove_repeats(docs).select("doc_id", stats.alias("long"), "text")
    )
    n_cut = (col("long.n_removed") + col("n_removed")).alias("n_cut")
    return cut_passages(deduplicated, keep_first=False).select(
        "doc_id", "long.*", "text", n_cut
    )


def repeat_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each maximal repeat of 400 bytes or more across documents."""
    return repeat_groups(read_corpus_table(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, short and repetitive flags, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, order_rules(docs, measures=BASE_MEASURES), BASE_MEASURES
    )
    return evaluated.select("doc_id", *BASE_MEASURES, "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences and return each piece's position and token id checksum."""
    sequences = pack_documents(read_corpus_table(spark, data_dir), PACKED_END_ID)
    with_checksums = with_arrow_columns(
        sequences, "ids_crc32 array<bigint>", _piece_checksums, "ids", "pieces"
    )
    pieces = with_checksums.select(
        "sequence_id", inline(arrays_zip("pieces", "ids_crc32"))
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pieces.select("*", "pieces.*").select(*columns)


def _piece_checksums(sequences: pa.Array, pieces: pa.Array) -> list[pa.Array]:
    (ids, offsets), flat_pieces = from_list_array(sequences), pieces.flatten()
    starts = (
        offsets[pieces.value_parent_indices()] + flat_pieces.field("offset").to_numpy()
    )
    spans = zip(starts.tolist(), flat_pieces.field("length").to_pylist())
    checksums = pa.array(
        [checksum(ids[start : start + length]) for start, length in spans]
    )
    return [
        to_list_array(checksums, pieces.offsets.to_numpy() - pieces.offsets[0].as_py())
    ]


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``of`` is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
