from collections import Counter

import pytest

import corpus_pipeline
from corate.plans.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    reference_token_ids,
    prose,
    load_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

ALPHABETS = {"en": "abcdefghijklm", "el": "αβγδεζηθ"}
PASSAGE = prose(51, 500, "abcdef")
SAYING = prose(40, 501, "abcdef")


def make_document(doc_id, text=None, lang="en"):
    text = text or prose(150, doc_id, ALPHABETS[lang or "el"])
    return doc_id, text, lang, f"source{doc_id % 3}", len(text)


CLEAN_DOCS = [make_document(n, lang="en" if n % 2 else "el") for n in range(10, 50)]
LONG_DOC = make_document(1, prose(3000, 1, ALPHABETS["en"]))
ORIGINAL_TEXT = prose(400, 58, ALPHABETS["en"])
EDITED_TEXT = " ".join(
    f"edit{n}" if n % 70 == 60 else word for n, word in enumerate(ORIGINAL_TEXT.split())
)
INJECTED_DOCS = [
    make_document(50, CLEAN_DOCS[1][1]),
    make_document(51, f"{LONG_DOC[1]} ace"),
    *(
        make_document(n, f"{make_document(n)[1]}{n} {PASSAGE} {n % 10}")
        for n in (52, 53)
    ),
    *(
        make_document(n, f"{make_document(n)[1]}{n} {SAYING} {n % 10}")
        for n in (54, 55)
    ),
    make_document(56, PASSAGE),
    make_document(57, lang=None),
    make_document(58, ORIGINAL_TEXT),
    make_document(59, EDITED_TEXT),
]


@pytest.fixture(scope="module")
def after(spark):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    rows = [
        LONG_DOC,
        *CLEAN_DOCS,
        *INJECTED_DOCS,
        *((*row, None, None, None) for row in EDGE_CASE_ROWS),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "score", "kept", "copies", "doc"
    )
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
    return results


def get_doc_ids(rows):
    return {row.doc_id for row in rows}


def test_drops_documents_with_no_detectable_language(after):
    assert not get_doc_ids(after["language_id"]) & {9001, 9002, 9003, 9004}
    assert [row.lang for row in after["language_id"] if row.doc_id == 57] == ["el"]


def test_removes_exact_and_near_duplicates(after):
    assert get_doc_ids(after["language_id"]) - get_doc_ids(
        after["simhash_near_dedup"]
    ) == {50, 51}
    assert max(Counter(row.text for row in after["simhash_near_dedup"]).values()) == 1


def test_deduplicates_only_passages_over_fifty_words(after):
    rows_by_id = {row.doc_id: row for row in after["suffix_array_dedup"]}
    assert 200 < len(SAYING) < len(PASSAGE) < 398 and 56 not in rows_by_id
    assert rows_by_id[53][:5] == make_document(53, f"{make_document(53)[1]}53\n3")
    assert all(
        rows_by_id[row[0]][:5] == row
        for row in [LONG_DOC, *CLEAN_DOCS, INJECTED_DOCS[2], *INJECTED_DOCS[4:6]]
    )


def test_keeps_one_intact_copy_of_near_duplicates_missed_by_simhash(after):
    assert {58, 59} <= get_doc_ids(after["simhash_near_dedup"])
    assert [
        row.text for row in after["suffix_array_dedup"] if row.doc_id in (58, 59)
    ] == [ORIGINAL_TEXT]


@pytest.mark.parametrize(
    "name, gone",
    [
        ("language_id", [9001, 9002, 9003, 9004, None]),
        ("simhash_near_dedup", [9002, 9003, 9007, None]),
        ("suffix_array_dedup", [-(2**63)]),
        ("source_mixing", [9001, 9002, 9003, None]),
        ("bpe_encoding", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, gone):
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENT_SCHEMA
    )
    docs_df = add_conflicting_columns(
        docs_df, "doc", "ids", "size", "rejected", "n_removed", "is_remnant"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) + Counter(gone) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    if name == "bpe_encoding":
        expected = [
            (doc_id, reference_token_ids(text)) for doc_id, text in EDGE_CASE_ROWS
        ]
        assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    else:
        assert result_df.dtypes == docs_df.dtypes and set(rows) <= set(
            docs_df.collect()
        )


def test_runs_end_to_end_on_sample_corpus(spark, small_dir):
    texts = dict(load_sample_rows(small_dir, "documents", "doc_id", "text"))
    rows = corpus_pipeline.run(spark, small_dir).collect()
    unmodified_ids = {
        row.doc_id for row in rows if row.ids == reference_token_ids(texts[row.doc_id])
    }
    assert (
        len({texts[doc_id] for doc_id in unmodified_ids})
        == len(unmodified_ids)
        > 0.9 * len(get_doc_ids(rows))
        > 50
    )


def test_encodes_source_mixing_output(after):
    mixed_rows = after["source_mixing"]
    assert max(Counter(row.text for row in mixed_rows).values()) in (2, 3)
    expected = Counter(
        (row.doc_id, *reference_token_ids(row.text)) for row in mixed_rows
    )
    assert Counter((row.doc_id, *row.ids) for row in after["bpe_encoding"]) == expected


def test_runs_end_to_end_on_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
