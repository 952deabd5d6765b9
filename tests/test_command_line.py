"""End-to-end tests that run the CLI jobs on CSV files."""

import json
import os
from itertools import combinations
from pathlib import Path

import pytest

from corate import AlsSettings
from corate.cli import main, parse_command
from corate.queries import neighbourhood_sql, similarity_sql, updates_sql
from corate.queries.inputs_sql import HOLDOUT_CTES
from tests.awkward_data import make_edge_case_ratings, make_edge_case_requests
from tests.support import assert_same_rows, root_mean_square, run_sql, to_tuples


def write_csv(path: Path, header: str, rows) -> str:
    path.write_text("\n".join([header, *(",".join(map(str, row)) for row in rows)]))
    return str(path)


def read_result(output_dir: Path) -> list[tuple[int, int, float]]:
    lines = "".join(
        part.read_text() for part in sorted(output_dir.glob("part-*"))
    ).splitlines()
    return [
        (int(a), int(b), float(c)) for a, b, c in (line.split(", ") for line in lines)
    ]


@pytest.fixture
def inputs(tmp_path):
    """Write the edge-case tables as CSV files. Their nulls and NaNs become malformed lines."""
    return (
        write_csv(
            tmp_path / "ratings.csv", "user,movie,rating,time", make_edge_case_ratings()
        ),
        write_csv(tmp_path / "test.csv", "user,movie", make_edge_case_requests()),
    )


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments):
        main([str(argument) for argument in arguments])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture(scope="module")
def truth(awkward_dir):
    statement = f"WITH {HOLDOUT_CTES} SELECT * FROM asked WHERE rating IS NOT NULL"
    rows = run_sql(statement, awkward_dir).to_pylist()
    return {(row["user_id"], row["movie_id"]): row for row in rows}


def reference_predictions(statement, data_dir, truth):
    rows = to_tuples(run_sql(statement, data_dir))
    return [row[:3] for row in rows if row[:2] in truth and row[2] is not None]


def assert_report_matches(report, predictions, truth):
    errors = [
        round(abs(truth[user, movie]["rating"] - p), 9)
        for user, movie, p in predictions
    ]
    assert predictions == sorted(predictions)
    assert report["n"] == len(errors)
    assert report["rmse"] == pytest.approx(root_mean_square(errors))
    assert report["error_counts"] == [
        sum(min(int(e), 4) == n for e in errors) for n in range(5)
    ]


@pytest.mark.parametrize(
    "line, job, values",
    [
        ("item-cf r t", "run_item_cf", ["r", "t", None, 20]),
        ("als r t o --reg 0.3", "run_als", ["r", "t", "o", AlsSettings(reg=0.3)]),
        ("blend r t o", "run_blend", ["r", "t", "o"]),
        ("validate r t o", "validate_files", ["r", "t", "o"]),
        ("load-ratings r o --strict", "load_ratings", ["r", "o", True]),
        ("load-requests t o", "load_requests", ["t", "o", False]),
        ("nightly s monday e t", "run_nightly", ["s", "monday", "e", "t"]),
    ],
)
def test_parse_command_returns_job_and_arguments(line, job, values):
    job_fn, arguments = parse_command(line.split())
    assert (job_fn.__name__, list(arguments.values())) == (job, values)


def test_similar_movies(run, inputs, awkward_dir, tmp_path):
    (report,) = run("similar-movies", inputs[0], tmp_path / "out", "--family", "cyclic")
    expected = run_sql(similarity_sql.SIMILAR_MOVIES_CYCLIC_HASH, awkward_dir)
    assert_same_rows(read_result(tmp_path / "out/similar_movies"), expected)
    assert report == {"n_pairs": expected.num_rows}


def test_user_cf(run, inputs, awkward_dir, truth, tmp_path):
    (report,) = run("user-cf", *inputs, tmp_path / "out")
    predictions = read_result(tmp_path / "out/predictions")
    expected = reference_predictions(
        neighbourhood_sql.USER_CF_PREDICTIONS, awkward_dir, truth
    )
    assert_same_rows(predictions, expected)
    assert_report_matches(report, predictions, truth)


def test_item_cf_overwrites_only_its_own_output(
    spark, run, inputs, awkward_dir, truth, tmp_path
):
    run("item-cf", *inputs, tmp_path, "-k", 1)
    (tmp_path / "predictions/part-99999").write_text("1, 2, 3.0\n")
    (report,) = run("item-cf", *inputs, tmp_path)
    predictions = read_result(tmp_path / "predictions")
    assert_same_rows(
        predictions,
        reference_predictions(updates_sql.SCORED_REQUESTS, awkward_dir, truth),
    )
    assert_report_matches(report, predictions, truth)
    assert all(Path(path).exists() for path in inputs)
    assert spark.read.parquet(f"{tmp_path}/quarantine/ratings").count() == 7


def test_item_cf_lsh_reports_both_variants(run, inputs, awkward_dir, truth, tmp_path):
    # With one hash per band, LSH is very unlikely to miss a similar pair.
    reports = run("item-cf-lsh", *inputs, tmp_path / "out", "--bands", 60)
    by_method = {report["method"]: report for report in reports}
    predictions = read_result(tmp_path / "out/predictions")
    expected = reference_predictions(
        neighbourhood_sql.ITEM_CF_FROM_STORED_PAIRS, awkward_dir, truth
    )
    assert_same_rows(predictions, expected)
    assert_report_matches(by_method["item_cf_lsh"], predictions, truth)
    top_20 = sorted(
        reference_predictions(updates_sql.SCORED_REQUESTS, awkward_dir, truth)
    )
    assert_report_matches(by_method["item_cf"], top_20, truth)


def test_als_scores_warm_pairs_without_label_leakage(run, inputs, truth, tmp_path):
    (report,) = run("als", *inputs, tmp_path / "out")
    predictions = read_result(tmp_path / "out/predictions")
    assert {row[:2] for row in predictions} == {
        p for p in truth if truth[p]["status"] == "warm"
    }
    assert_report_matches(report, predictions, truth)

    altered = [
        (*row[:2], 1.0 if row[:2] in truth else row[2])
        for row in make_edge_case_ratings()
    ]
    run(
        "als",
        write_csv(tmp_path / "altered.csv", "header", altered),
        inputs[1],
        tmp_path / "out",
    )
    assert_same_rows(read_result(tmp_path / "out/predictions"), predictions, 1e-3)


def test_compare_reports_own_and_common_scopes(run, inputs, truth, tmp_path):
    counts = {
        (r["method"], r["scope"]): r["n"]
        for r in run("compare", *inputs, tmp_path / "out")
    }
    n_warm = sum(row["status"] == "warm" for row in truth.values())
    n_known_user = sum(row["status"] != "cold_user" for row in truth.values())
    assert counts == {
        (method, scope): n_known_user if scope == "own" and method != "als" else n_warm
        for method in ("user_cf", "item_cf", "item_cf_lsh", "als")
        for scope in ("own", "common")
    }


def test_significance_report_matches_written_predictions(spark, run, inputs, tmp_path):
    report = run("significance", *inputs, tmp_path / "out", "--resamples", 500)
    rows = spark.read.parquet(f"{tmp_path}/out/predictions").collect()
    methods = ("als", "item_cf", "item_cf_lsh", "user_cf")
    rmse = {
        name: root_mean_square(row[name] - row.rating for row in rows)
        for name in methods
    }
    assert [(line["method_a"], line["method_b"]) for line in report] == [
        *combinations(methods, 2)
    ]
    for line in report:
        assert (line["n"], line["n_users"]) == (
            len(rows),
            len({row.user_id for row in rows}),
        )
        assert line["gap"] == pytest.approx(
            rmse[line["method_a"]] - rmse[line["method_b"]]
        )
        assert line["gap_low"] <= line["gap"] <= line["gap_high"]


def test_runs_query_by_name(spark, run, small_dir, tmp_path):
    (report,) = run("query", "holdout_split", small_dir, tmp_path)
    assert (
        report["n_rows"]
        == spark.read.parquet(f"{tmp_path}/train", f"{tmp_path}/truth").count()
    )


def test_ingest_processes_each_file_once_regardless_of_age(run, tmp_path):
    (tmp_path / "in").mkdir()
    for count, mtime in enumerate((1_700_000_000, 1_000_000_000), start=1):
        path = write_csv(tmp_path / f"in/{count}.csv", "header", [(1, 2, 3.0)])
        os.utime(path, (mtime, mtime))
        assert run("ingest", tmp_path / "in", tmp_path / "store") == [{"n_rows": count}]
