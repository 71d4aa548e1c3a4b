"""How strongly every two questions of a study go together.

The contingency tables of all pairs come from one pass over the answers: tasks
count blocks of rows with numpy and send one row per occupied cell, so what is
shuffled follows the codes in use and not the number of answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.codes import round_half_even

#: Rows that a task counts at once; larger studies are split into parts of about this size.
BLOCK_ROWS = 200_000


def pair_counts(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Occupied cells of (group, a, b), counted; rows with a negative a or b are left out."""
    both = (a >= 0) & (b >= 0)
    group, a, b = group[both], a[both], b[both]
    if not len(a):
        return a, a, a, a
    wide, deep = int(a.max()) + 1, int(b.max()) + 1
    cell = (group.astype(np.int64) * wide + a) * deep + b
    if (int(group.max()) + 1) * wide * deep <= 4 * BLOCK_ROWS:
        counts = np.bincount(cell)
        cells = np.flatnonzero(counts)
        counts = counts[cells]
    else:
        cells, counts = np.unique(cell, return_counts=True)
    return cells // (wide * deep), cells // deep % wide, cells % deep, counts


def contingency_cells(rows: DataFrame, group: str, variables: list[str], row_id: str) -> DataFrame:
    """Occupied cells of the tables of all pairs of ``variables``, per ``group``.

    ``row_id`` deals the rows of large groups out to several tasks.  One row per ``group``, ``variable_a``, ``variable_b``, ``code_a`` and
    ``code_b`` with ``n`` rows.  Variables are paired in code point order; null
    codes do not count.
    """
    names = sorted(variables)
    field = dict(rows.dtypes)[group]
    outputs = [group, "variable_a", "variable_b", "code_a", "code_b", "n"]

    def count(table: pa.Table) -> Iterator[pa.RecordBatch]:
        def numbered(name: str) -> tuple[np.ndarray, pa.Array]:
            column = table[name].combine_chunks().dictionary_encode()
            column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
            return column.indices.fill_null(-1).to_numpy(zero_copy_only=False), column.dictionary
        groups, group_values = numbered(group)
        codes = {name: numbered(name) for name in names}
        for a, b in combinations(names, 2):
            in_group, in_a, in_b, n = pair_counts(groups, codes[a][0], codes[b][0])
            yield pa.RecordBatch.from_arrays([
                group_values.take(pa.array(in_group)), pa.array([a] * len(n), pa.string()), pa.array([b] * len(n), pa.string()),
                codes[a][1].take(pa.array(in_a)), codes[b][1].take(pa.array(in_b)), pa.array(n, pa.int64())], names=outputs)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield from count(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield from count(pa.Table.from_batches(held))

    # A study's rows lie together, so that few tasks send cells of the same tables.
    parts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_parts"))
    dealt = rows.join(parts, group).withColumn("_part", F.pmod(F.xxhash64(row_id), F.col("_parts")))
    counted = dealt.repartition(group, "_part").sortWithinPartitions(group, "_part").select(group, *names).mapInArrow(
        blocks, f"`{group}` {field}, variable_a string, variable_b string, code_a string, code_b string, n long")
    return counted.groupBy(*outputs[:-1]).agg(F.sum("n").alias("n"))


def associations(rows: DataFrame, group: str, variables: list[str], row_id: str) -> DataFrame:
    """Cramér's V of all pairs of ``variables`` per ``group``, without bias correction.

    Rows with both codes count.  The value is null where a variable has a single
    code among them.
    """
    table = [group, "variable_a", "variable_b"]
    cells = contingency_cells(rows, group, variables, row_id).repartition(*table)

    def total(*by: str):
        return F.sum("n").over(Window.partitionBy(*table, *by))

    # Chi-square over n is the sum of n_ij^2 / (n_i n_j) less one, which covers empty cells too.
    share = F.col("n") / F.col("in_a") * (F.col("n") / F.col("in_b"))
    found = (cells.withColumn("in_a", total("code_a")).withColumn("in_b", total("code_b")).groupBy(*table).agg(
        F.sum("n").alias("n_rows"), F.countDistinct("code_a").cast("int").alias("levels_a"),
        F.countDistinct("code_b").cast("int").alias("levels_b"), F.greatest(F.sum(share) - 1, F.lit(0.0)).alias("phi2")))
    least = F.least("levels_a", "levels_b") - 1
    return found.select(*table, "n_rows", "levels_a", "levels_b", round_half_even(
        F.sqrt(F.try_divide("phi2", least)), 4).alias("cramers_v"))
