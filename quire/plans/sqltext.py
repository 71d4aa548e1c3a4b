"""DuckDB SQL fragments that restate the cleaning rules independently.

The query modules use these to write reference SQL for their jobs; tests
run that SQL in DuckDB over the same Parquet tables and compare results.
The fragments use different means from the Spark expressions where they
can (integer casts instead of text rewrites), so agreement is a real check.
"""

from __future__ import annotations

from quire.functions.codes import NULL_TOKENS, SENTINELS, WHITESPACE_CHARS

# Column layout of the delivered answer table.
RESPONSE_IDS = ["submission_id", "study_id", "serial", "wave", "submitted_at", "received_at"]
CELLS = [
    "weight", "vote_choice", "vote_flag", "vote_prev", "vote_second", "party_close", "party_best",
    "feel_p1", "feel_p2", "feel_p3", "feel_p4", "feel_l1", "feel_l2", "feel_l3", "feel_l4",
    "left_right", "equality", "gender", "age_band", "education", "region", "interest",
    "news_days", "care_winner", "protest", "gov_self", "big_interest", "power_matters",
    "vote_matters", "parties_care", "parties_needed", "satisfaction", "services_tax",
    "immigration", "warming", "marriage", "abortion", "income_gap", "trust_gov",
    "member_org", "contact_rep", "other_text",
]
CODED = [c for c in CELLS[1:-1] if c != "vote_flag"]


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS) + ")"


def clean(x: str) -> str:
    stripped = f"trim({x}, {WS_SQL})"
    return (f"(CASE WHEN {x} IS NULL OR {x} IN {in_list(NULL_TOKENS)} THEN NULL "
            f"WHEN {stripped} IN ('', 'nan', 'None') THEN NULL ELSE {stripped} END)")


def code(x: str) -> str:
    """Code of an already cleaned cell, via an integer cast."""
    return (f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+\\.0') "
            f"THEN CAST(CAST(left({x}, length({x}) - 2) AS HUGEINT) AS VARCHAR) ELSE {x} END)")


def num(c: str) -> str:
    """Number of a code: NULL for sentinels and non-numbers."""
    return (f"(CASE WHEN {c} IN {in_list(SENTINELS)} THEN NULL "
            f"WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({c} AS DOUBLE) END)")


def round_even(x: str, d: int) -> str:
    s = 10 ** d
    return f"(round_even(({x}) * {s}, 0) / {s})"


CURRENT_CTE = (
    "dedup AS (SELECT * FROM responses QUALIFY row_number() OVER ("
    "PARTITION BY study_id, serial, wave ORDER BY submitted_at DESC, submission_id DESC) = 1), "
    "cur AS (SELECT " + ", ".join(RESPONSE_IDS) + ", "
    + ", ".join(f"{clean(c)} AS {c}" for c in CELLS) + " FROM dedup)"
)

CODES_CTE = (
    "codes AS (SELECT submission_id, study_id, wave, variable, code FROM ("
    + " UNION ALL ".join(f"SELECT submission_id, study_id, wave, '{c}' AS variable, {code(c)} AS code FROM cur"
                         for c in CODED)
    + ") WHERE code IS NOT NULL)"
)

OUTCOME_CTE = (
    "outcome AS (SELECT cur.*, " + code("cur.vote_choice") + " AS tcode, s.positive_code "
    "FROM cur LEFT JOIN studies s USING (study_id)), "
    "lab AS (SELECT *, CAST(tcode = positive_code AS INTEGER) AS label FROM outcome WHERE tcode IS NOT NULL)"
)

VALUE_LABELS_CTE = (
    "cb AS (SELECT DISTINCT ON (study_id, row_no) * FROM codebook_rows), "
    "cbe AS (SELECT *, (CASE WHEN regexp_full_match(trim(coalesce(value, ''), " + WS_SQL + "), '-?[0-9]+\\.0') "
    "THEN CAST(CAST(left(trim(coalesce(value, ''), " + WS_SQL + "), length(trim(coalesce(value, ''), " + WS_SQL
    + ")) - 2) AS HUGEINT) AS VARCHAR) ELSE trim(coalesce(value, ''), " + WS_SQL + ") END) AS code "
    "FROM cb WHERE variable IS NOT NULL AND variable <> ''), "
    "vl AS (SELECT study_id, variable, code, arg_max_null(value_labels, row_no) AS value_label "
    "FROM cbe WHERE code <> '' GROUP BY ALL)"
)
