"""The layout of a wide answer table and the column roles that drive the jobs.

Nothing here names a survey column directly; the defaults describe the
delivered ``responses`` table and can be swapped for another layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    """Where things live in the raw answer table.

    ``first_cell``..``last_cell`` are the raw answer columns that loading
    cleans; ``first_code``..``last_code`` are the coded questions that the
    code-level views unpivot (minus ``flag``).
    """

    id_col: str = "submission_id"
    study_col: str = "study_id"
    respondent_col: str = "serial"
    wave_col: str = "wave"
    submitted_col: str = "submitted_at"
    received_col: str = "received_at"
    first_cell: str = "weight"
    last_cell: str = "other_text"
    first_code: str = "vote_choice"
    last_code: str = "contact_rep"
    target: str = "vote_choice"
    positive: str = "4"
    flag: str = "vote_flag"
    flag_true: str = "1"

    @property
    def key(self) -> tuple[str, str, str]:
        return (self.study_col, self.respondent_col, self.wave_col)

    def span(self, columns: list[str], first: str, last: str) -> list[str]:
        i, j = columns.index(first), columns.index(last)
        return columns[i:j + 1]

    def cell_columns(self, columns: list[str]) -> list[str]:
        return self.span(columns, self.first_cell, self.last_cell)

    def code_columns(self, columns: list[str]) -> list[str]:
        return [c for c in self.span(columns, self.first_code, self.last_code) if c != self.flag]


DEFAULT_LAYOUT = Layout()


def _opt(value, kind):
    """``kind(value)``, or None for a missing value (which makes the trait NULL)."""
    return None if value is None else kind(value)


@dataclass(frozen=True)
class Trait:
    """An oriented scale: trait = offset + sign * value of ``variable``.

    A missing offset or sign leaves the trait NULL on every row, as the
    arithmetic would.
    """

    variable: str
    name: str
    offset: float | None
    sign: int | None


@dataclass(frozen=True)
class Roles:
    """Column roles from the role spec table."""

    feature: tuple[str, ...]
    direct: tuple[str, ...]
    rule_items: tuple[str, ...]
    bins: dict[str, str] = field(default_factory=dict)
    traits: tuple[Trait, ...] = ()

    @property
    def model_features(self) -> tuple[str, ...]:
        """Feature and direct-signal columns, in table order."""
        return self.feature

    @staticmethod
    def from_rows(rows: list[dict]) -> "Roles":
        feature = tuple(r["variable"] for r in rows if r["role"] in ("feature", "direct"))
        direct = tuple(r["variable"] for r in rows if r["direct_signal"])
        items = tuple(r["variable"] for r in rows if r["rule_item"])
        bins = {r["variable"]: r["bin_preset"] for r in rows if r.get("bin_preset")}
        traits = tuple(
            Trait(r["variable"], r["trait"], _opt(r["orient_offset"], float), _opt(r["orient_sign"], int))
            for r in rows if r.get("trait"))
        return Roles(feature, direct, items, bins, traits)
