"""Versions of the answer table against the table rebuilt for every single time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quire.operators import edits, history, ingest
from quire.plans.ingestion import answer_table_history
from quire.sources.tables import read_table
from quire.spec import Layout

SMALL = Layout(first_cell="weight", first_code="q", last_cell="note", last_code="q")
RAW = ("submission_id long, study_id long, serial string, wave int, submitted_at timestamp, received_at timestamp, "
       "weight string, q string, note string")
EDITS = "edit_id long, submission_id long, variable string, new_value string, edited_at timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(n)


def made_up_logs(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Invented deliveries and edits on few days, so that many fall together; copies and unknown targets included."""
    rng = random.Random(seed)
    sent = [(i, 1, rng.choice("ab"), rng.randrange(2), day(rng.randrange(12)), day(rng.randrange(12)), "1.5",
             rng.choice(("1", " 2 ", "NA", None)), rng.choice(("x", None))) for i in range(16)]
    log = [(i, rng.randrange(18), rng.choice(("q", "q", "note", "weight", "Q")), rng.choice(("1", "2", None, " 2", "nan")),
            day(rng.randrange(14))) for i in range(60)]
    return sent + rng.choices(sent, k=5), log


def cleaned(cell: str | None) -> str | None:
    return None if cell in (None, "NA", "nan") else cell.strip()


def rebuilt(sent: list[tuple], log: list[tuple]) -> set[tuple]:
    """Each questionnaire's row at every time; a row is noted whenever it differs from the one before."""
    times = sorted({r[5] for r in sent} | {e[4] for e in log})
    versions = []
    for key in sorted({r[1:4] for r in sent}):
        last = None
        for t in times:
            here = [r for r in sent if r[1:4] == key and r[5] <= t]
            if not here:
                continue
            top = max(here, key=lambda r: (r[4], r[0]))
            cells = {"weight": cleaned(top[6]), "q": cleaned(top[7]), "note": cleaned(top[8])}
            for e in sorted((e for e in log if e[4] <= t and e[1] == top[0]), key=lambda e: (e[4], e[0])):
                if e[2] in ("q", "note"):
                    cells[e[2]] = cleaned(e[3])
            row = (*top[:6], *cells.values())
            if row != last:
                if last:
                    versions[-1][1] = t
                versions.append([t, None, *row])
                last = row
    return {tuple(v) for v in versions}


@pytest.mark.parametrize("seed", range(4))
def test_versions_equal_the_table_at_every_time(spark, seed):
    sent, log = made_up_logs(seed)
    found = history.answer_history(spark.createDataFrame(sent, RAW), spark.createDataFrame(log, EDITS), SMALL).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == rebuilt(sent, log)


def test_tables_of_the_past(spark, small):
    found = answer_table_history(spark, small).cache()
    raw, log = read_table(spark, small, "responses"), read_table(spark, small, "answer_edits")
    for share in (0.1, 0.6, 1.0):
        t = raw.select(F.percentile_approx(F.unix_micros("received_at"), share)).first()[0]
        t = F.timestamp_micros(F.lit(t if share < 1 else 4_000_000_000_000_000))
        then = edits.apply_edits(ingest.current_responses(raw.filter(F.col("received_at") <= t)),
                                 log.filter(F.col("edited_at") <= t))
        known = history.known_at(found, t)
        assert known.columns == then.columns and known.count() == then.count() > 0
        assert known.exceptAll(then).isEmpty()
    found.unpersist()
