"""The study tables of one folder, with the derived views every job starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quire.operators import codebook, edits, features, ingest, target
from quire.operators.store import materialize
from quire.session import compile_wide_rows
from quire.sources.tables import read_roles, read_table
from quire.spec import DEFAULT_LAYOUT, Layout, Roles


class StudyData:
    """Lazy views over ``<folder>/{responses,studies,variable_roles,codebook_rows,answer_edits}``.

    Each property only builds a plan, so a job pays for the columns and rows
    it actually uses.  Jobs that start from the current table many times ask
    for ``write_current``: it is then cleaned once and written to the shared
    checkpoint folder.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT,
                 apply_edits: bool = False, write_current: bool = False):
        compile_wide_rows(spark)
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.apply_edits = apply_edits
        self.write_current = write_current

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("responses")

    @cached_property
    def studies(self) -> DataFrame:
        return self.table("studies")

    @cached_property
    def codebook_rows(self) -> DataFrame:
        return self.table("codebook_rows")

    @cached_property
    def roles(self) -> Roles:
        """Column roles, listed in the order of the answer table's columns."""
        position = {c: i for i, c in enumerate(self.raw.columns)}
        rows = sorted(read_roles(self.spark, self.folder),
                      key=lambda r: position.get(r["variable"], len(position)))
        return Roles.from_rows(rows)

    @cached_property
    def current(self) -> DataFrame:
        cur = ingest.current_responses(self.raw, self.layout)
        if self.apply_edits:
            cur = edits.apply_edits(cur, self.table("answer_edits"), self.layout)
        if self.write_current:
            cur = materialize(cur, "current")
        return cur

    @cached_property
    def outcome(self) -> DataFrame:
        return target.with_outcome(self.current, self.studies, self.layout)

    @cached_property
    def labelled(self) -> DataFrame:
        return target.labelled_rows(self.outcome)

    @cached_property
    def value_labels(self) -> DataFrame:
        return codebook.value_labels(self.codebook_rows)

    def supervised(self, restricted: bool = False, keep: list[str] = ()) -> DataFrame:
        roles = self.roles
        excluded = list(roles.direct) if restricted else []
        return features.supervised_table(self.labelled, list(roles.model_features), excluded,
                                         self.layout, keep)
