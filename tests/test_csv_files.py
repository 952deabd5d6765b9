import gzip
import math

import pytest
from corate.jobs.ingest import load_ratings, load_requests, validate_files
from tests.support import assert_same_rows, settings

# Synthetic test data, including deliberately malformed lines.
VALID_LINES = [
    "1,10,4.0,1700000000",
    '"1","10","4.5"',
    ' 002 , +20 , 3 ,"a ""remark"", with commas, 日本語"',
    "user,movie,rating",
    "-9223372036854775808,9223372036854775807,-1.0",
]
INVALID_LINES = {
    "": "bad_user",
    "guest,10,4.0": "bad_user",
    "1;10;4.0": "bad_user",
    "1": "bad_movie",
    "1,10.5,4.0": "bad_movie",
    "1,9223372036854775808,4.0": "bad_movie",
    "3,30": "bad_rating",
    "3,30,NaN": "bad_rating",
    '3,30,"3,5"': "bad_rating",
}


@pytest.fixture
def dirty_file(tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text(
        "\n".join(["user,movie,rating", *VALID_LINES, *INVALID_LINES]), encoding="utf-8"
    )
    return str(path)


def test_load_ratings_casts_deduplicates_and_quarantines(spark, dirty_file, tmp_path):
    ratings = load_ratings(spark, dirty_file, f"{tmp_path}/out")
    assert_same_rows(
        ratings, [(1, 10, 4.5, 2), (2, 20, 3.0, 1), (-(2**63), 2**63 - 1, -1.0, 1)]
    )
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine/ratings").collect()
    assert {row.line_text: row.reason for row in quarantined} == INVALID_LINES
    assert all(row.file_name.endswith("/ratings.csv") for row in quarantined)


def test_load_requests_does_not_require_rating(spark, dirty_file, tmp_path):
    pairs = load_requests(spark, dirty_file, f"{tmp_path}/out")
    assert_same_rows(
        pairs, [(1, 10, 2), (2, 20, 1), (3, 30, 3), (-(2**63), 2**63 - 1, 1)]
    )


def test_output_does_not_overwrite_unrelated_data(spark, tmp_path):
    (tmp_path / "ratings").mkdir()
    (tmp_path / "ratings/part-0.csv").write_text("a,b,c\n5,6,2.5\n")
    with pytest.raises(FileExistsError):
        load_ratings(spark, f"{tmp_path}/ratings", str(tmp_path))
    assert (tmp_path / "ratings/part-0.csv").exists()


def test_validation_reports_line_numbers_of_invalid_lines(spark, dirty_file, tmp_path):
    rejected = validate_files(spark, dirty_file, dirty_file, f"{tmp_path}/out").drop(
        "file_name"
    )
    expected = [
        (dataset, line_number, reason, text)
        for dataset in ("ratings", "requests")
        for line_number, (text, reason) in enumerate(
            INVALID_LINES.items(), start=len(VALID_LINES) + 2
        )
        if dataset == "ratings" or reason != "bad_rating"
    ]
    assert_same_rows(rejected, expected)
