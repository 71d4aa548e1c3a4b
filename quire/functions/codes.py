"""Column expressions that clean and decode raw answer cells.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that the loader treats as missing before any stripping: the empty
# string and the default NA tokens of the pandas CSV reader.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Values that still mean missing after stripping (case-sensitive).
STRIPPED_NULLS = ("", "nan", "None")

# Non-response sentinel codes, matched as text after code normalisation.
SENTINELS = ("-97", "96", "97", "98", "99", "998", "999", "9999")

# The characters Python's str.strip() removes: the ASCII controls \t \n \v
# \f \r and \x1c-\x1f, the space, and the Unicode White_Space characters
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class (Java and RE2 syntax).
WHITESPACE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = "^" + WHITESPACE + "+|" + WHITESPACE + "+$"

# A whole-number code written as a float, such as 4.0 or -007.0.
FLOAT_INTEGER = r"^-?[0-9]+\.0$"
# Plain decimal numbers (no exponent) and decimals that may carry an exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
EXPONENT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MISSING_CATEGORY = "Missing"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space, Unicode included, from both ends (no regex)."""
    return F.btrim(_as_col(c), F.lit(WHITESPACE_CHARS))


def clean_cell(c: Column | str) -> Column:
    """NULL for missing tokens, otherwise the stripped text (NULL if it is blank)."""
    c = _as_col(c)
    stripped = strip_ws(c)
    # Most cells are one visible ASCII character, and no missing token is that short.
    single = (F.octet_length(c) == 1) & c.between("!", "~")
    # Most others begin and end with a visible ASCII character: nothing to strip, which is slow.
    plain = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return (F.when(single, c)
            .when(c.isNull() | c.isin(*NULL_TOKENS), F.lit(None).cast("string"))
            .when(plain, c)
            .when(stripped.isin(*STRIPPED_NULLS), F.lit(None).cast("string"))
            .otherwise(stripped))


def rewrite_float_integer(c: Column) -> Column:
    """Rewrite a full match of -?digits.0 as the integer it denotes.

    ``007.0`` gives ``7``, ``-0.0`` gives ``0`` and ``-3.0`` gives ``-3``;
    ``4.00``, ``04`` and ``4.5`` are left alone.  Works on the text, so very
    long codes keep every digit.
    """
    zero = F.regexp_replace(c, r"^-?0+\.0$", "0")
    rewritten = F.regexp_replace(zero, r"^(-?)0*([0-9]+)\.0$", "$1$2")
    # Only cells ending in ".0" can change, and one digit before it needs no regex.
    digit = (F.length(c) == 3) & c.between("0", "9~")
    return F.when(~c.endswith(".0"), c).when(digit, F.left(c, F.lit(1))).otherwise(rewritten)


def normalise_code(c: Column | str) -> Column:
    """The normalised code of a raw cell: cleaned, then float integers rewritten."""
    return rewrite_float_integer(clean_cell(c))


def normalise_codebook_value(c: Column | str) -> Column:
    """Code of a codebook row: stripped, float integers rewritten, NULL as ''."""
    return rewrite_float_integer(strip_ws(F.coalesce(_as_col(c), F.lit(""))))


def numeric_from_code(code: Column | str) -> Column:
    """Number of a normalised code; NULL for sentinels and for non-numbers."""
    code = _as_col(code)
    return (F.when(code.isNull() | code.isin(*SENTINELS), F.lit(None).cast("double"))
            .when(code.rlike(PLAIN_NUMBER), code.try_cast("double"))
            .otherwise(F.lit(None).cast("double")))


def numeric_clean(c: Column | str) -> Column:
    """Number of a raw cell: sentinels and junk become NULL, no range check."""
    return numeric_from_code(normalise_code(c))


def scale_value(code: Column | str) -> Column:
    """A code read as a decimal number that may carry an exponent ("1e1" is 10)."""
    code = _as_col(code)
    return F.when(code.rlike(EXPONENT_NUMBER), code.try_cast("double"))


# Named ranges for 0-10 scales, as ordered (operator, bound, label) tests;
# the first test that holds gives the bin and "else" catches the rest.
BIN_PRESETS: dict[str, tuple[tuple[str, float | None, str], ...]] = {
    "thermometer": (
        ("<=", 2, "very low 0-2"),
        ("<=", 4, "low 3-4"),
        ("==", 5, "neutral 5"),
        ("<=", 7, "warm 6-7"),
        ("else", None, "very warm 8-10"),
    ),
    "left_right": (
        ("<=", 3, "left 0-3"),
        ("<=", 6, "centre 4-6"),
        ("else", None, "right 7-10"),
    ),
    "equality": (
        ("<=", 3, "pro-equality 0-3"),
        ("<=", 6, "middle 4-6"),
        ("else", None, "less redistribution 7-10"),
    ),
}
SCALE_MIN, SCALE_MAX = 0.0, 10.0


def bin_scale(value: Column, preset: str) -> Column:
    """Bin a 0-10 value with a preset; NULL outside [0, 10] or for NULL."""
    tests = BIN_PRESETS[preset]
    in_range = value.isNotNull() & (value >= SCALE_MIN) & (value <= SCALE_MAX)
    expr = None
    for op, bound, label in tests:
        if op == "else":
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
            break
        cond = (value <= bound) if op == "<=" else (value == bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(in_range, expr)


def bin_code(code: Column | str, preset: str) -> Column:
    """Bin of a normalised code under a preset (no bin for non-numbers)."""
    return bin_scale(scale_value(code), preset)


def code_text(cell: str) -> str:
    """``rewrite_float_integer`` for one text, for steps that decode distinct cells in tasks."""
    whole = re.fullmatch(r"(-?)0*([0-9]+)\.0", cell)
    if not whole:
        return cell
    return "0" if whole[2] == "0" else whole[1] + whole[2]


def bin_text(code: str, preset: str) -> str | None:
    """``bin_code`` for one text."""
    if not re.fullmatch(EXPONENT_NUMBER[1:-1], code):
        return None
    value = float(code)
    if not SCALE_MIN <= value <= SCALE_MAX:
        return None
    return next(label for op, bound, label in BIN_PRESETS[preset]
                if op == "else" or (value <= bound if op == "<=" else value == bound))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, pandas style: rint(x * 10^d) / 10^d.

    Spark's ``round`` rounds half up and ``bround`` rounds the shortest decimal
    form, so neither matches the binary-value rounding of NumPy and pandas.
    """
    scale = float(10 ** digits)
    return F.rint(_as_col(c) * F.lit(scale)) / F.lit(scale)


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, NULL when whole is zero or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den with 0 for a zero denominator, as the fold metrics define it."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
