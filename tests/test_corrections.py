"""Outcome, edits, validation, trees and exports on small made-up tables with written-out results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quire.functions.codes import clean_cell
from quire.operators import edits, ingest, target, tuning
from quire.sources.exports import read_coded_csv, write_csv
from quire.sources.tables import read_table
from quire.spec import Layout

SMALL = Layout(first_cell="vote_choice", last_cell="note", last_code="vote_flag")
SENT = dt.datetime(2024, 1, 1)
SCHEMA = ("submission_id long, study_id long, serial string, wave int, submitted_at timestamp, "
          "received_at timestamp, vote_choice string, vote_flag string, note string")


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(1, 7, "a", 1, SENT, SENT, "4", "1", "x"), (2, 7, "a", 1, SENT + dt.timedelta(1), SENT, "2", "1", "x"),
            (3, 7, "b", 1, SENT, SENT, "4", None, "y"), (4, 8, "c", 0, SENT, SENT, None, "1", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_studies_without_a_register_keep_their_outcome(spark, raw):
    register = spark.createDataFrame([], "study_id long, target_variable string, positive_code string")
    found = target.with_outcome(raw, register, SMALL)
    assert {r["submission_id"]: r["label"] for r in found.collect()} == {1: 1, 2: 0, 3: 1, 4: None}
    assert {r["submission_id"] for r in target.flag_audit(found, SMALL).collect()} == {2, 3, 4}


def test_wave_zero_is_reported_for_unknown_studies(spark, raw):
    register = spark.createDataFrame([(7, 1, SENT, SENT + dt.timedelta(9))],
                                     "study_id long, n_waves int, field_start timestamp, field_end timestamp")
    found = {(r["submission_id"], r["reason"]) for r in ingest.submission_failures(raw, register).collect()}
    assert found == {(2, "received_before_submitted"), (4, "unknown_study"), (4, "bad_wave")}


def test_ignored_edits_name_their_problem(spark, raw):
    log = [(1, 1, "vote_choice"), (2, 2, "vote_choice"), (3, 2, "VOTE_CHOICE"), (4, 99, "retired"), (5, 3, "note")]
    table = spark.createDataFrame([(i, s, v, None, "r", "e", SENT) for i, s, v in log],
                                  "edit_id long, submission_id long, variable string, new_value string, "
                                  "reason string, editor string, edited_at timestamp")
    found = {(r["edit_id"], r["problem"]) for r in edits.ignored_edits(raw, table, SMALL).collect()}
    assert found == {(1, "superseded_submission"), (3, "unknown_variable"), (4, "unknown_variable"),
                     (4, "unknown_submission")}


def test_exports_survive_a_round_trip(spark, small, tmp_path):
    # Made-up cells with everything that breaks naive readers.
    odd = spark.createDataFrame(
        [("03", 'say "hi", \\ and\r\nmore\nlines', " 4.0 "), ("", None, "N/A"), ("0.9130", "é" * 30_000, '"')],
        "a string, b string, c string")
    write_csv(odd, str(tmp_path / "odd"))
    found = {tuple(r) for r in read_coded_csv(spark, str(tmp_path / "odd")).collect()}
    assert found == {tuple(r) for r in odd.select(*[clean_cell(c) for c in odd.columns]).collect()}
    responses = read_table(spark, small, "responses")
    write_csv(responses, str(tmp_path / "all"))
    back = read_coded_csv(spark, str(tmp_path / "all"))
    cells = [c for c, kind in responses.dtypes if kind == "string"]
    expected = responses.select(F.col("submission_id").cast("string"), *[clean_cell(c).alias(c) for c in cells])
    got = back.select("submission_id", *cells)
    assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()
    with pytest.raises(AnalysisException):
        read_coded_csv(spark, str(tmp_path / "missing")).count()
