"""Stretches of a text that repeat the same words over and over.

Looping generators, broken exports and spam leave runs such as "buy now buy now
buy now buy now".  A run is a stretch of consecutive words with smallest period
q (words q apart are equal) and at least ``REPEATS`` periods and ``MIN_WORDS``
words, as long as it can be.

Runs are found among maximal pairs: two places of a text from which the same
words follow, with different words before them and after what they share.  All
suffixes are sorted, and the tree of intervals with a common beginning is built
from the longest beginnings to the shortest.  Each interval lists its places in
text order with the class of the word before them.  Where two intervals merge,
places that become neighbours and differ in class are a maximal pair at that
depth.  If their distance is at most a third of what they share, the pair spans
exactly one run, with no need to extend it; of several distances for the same
stretch the smallest is its period.

Only places with an equal four-word beginning close by can be part of such a
pair, so the tree is built over these alone, and texts without repetition cost
little more than the sort.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least this many periods and words.
REPEATS, MIN_WORDS = 4, 6
#: Words that are sorted at once; a longer text is sorted alone.
BLOCK_WORDS = 400_000

RUN = "struct<start: long, length: long, period: long>"


def number_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Number the words of several texts, and where each text starts.

    Equal words of one text share a number; different texts share none.  A
    number of its own stands before each text and after the last one.
    """
    fresh = count()
    parts = []
    for words in texts:
        numbers = defaultdict(fresh.__next__)
        parts += [np.array([next(fresh)]), np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))]
    starts = np.cumsum([1, *(len(words) + 1 for words in texts)])[:-1]
    return np.concatenate([*parts, [next(fresh)]]), starts


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, 8... words, until all differ.

    Each step sorts only the suffixes that still share their beginning.
    """
    ranks, levels = np.zeros(len(words), dtype=np.int64), []
    at, key, width = np.arange(len(words)), words, 1
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        above, new = ranks[at], np.r_[True, key[1:] != key[:-1]]
        ranks[at] = above + group_starts(new) - group_starts(np.r_[True, above[1:] != above[:-1]])
        levels.append(ranks.astype(np.int32))
        at = at[~(new & np.r_[new[1:], True])]
        key = ranks[at] * len(words) + ranks[at + width]
        width *= 2
    return levels


def group_starts(new: np.ndarray) -> np.ndarray:
    """For each row the first row of its group; ``new`` marks those first rows."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def close_repeats(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that may start a run or its second period, sorted, and the words each shares with the next."""
    none = np.zeros(0, dtype=np.int64)
    if len(levels) < 4:
        return none, none
    four = levels[2]
    by_text = np.argsort(four, kind="stable")
    same = four[by_text[1:]] == four[by_text[:-1]]
    gap = np.where(same, np.diff(by_text), len(four))
    nearest = np.full(len(four), len(four))
    nearest[by_text[1:]] = gap
    nearest[by_text[:-1]] = np.minimum(nearest[by_text[:-1]], gap)
    places = np.flatnonzero(nearest < len(four))
    places = places[np.argsort(levels[-1][places])]
    if len(places) < 2:
        return none, none
    left, right = places[:-1], places[1:]
    shared = np.zeros(len(left), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared += (levels[k][left + shared] == levels[k][right + shared]) * (1 << k)
    longest = np.maximum(np.r_[0, shared], np.r_[shared, 0])
    close = np.flatnonzero((REPEATS - 1) * nearest[places] <= longest)
    if len(close) < 2:
        return none, none
    return places[close], np.r_[np.minimum.reduceat(shared[:close[-1]], close[:-1]), 0]


def find_runs(words: np.ndarray) -> dict[tuple[int, int], int]:
    """Period of every run by its first word and the word after its last."""
    places, shared = close_repeats(suffix_ranks(words))
    before = words[places - 1]
    classes = dict(zip(places.tolist(), before.tolist()))
    runs: dict[tuple[int, int], int] = {}

    def merged(some: list[int], others: list[int], depth: int) -> list[int]:
        """Both lists in text order; runs between places that become neighbours are noted."""
        few, many = (some, others) if len(some) < len(others) else (others, some)
        for place in few:
            k = bisect_left(many, place)
            for other in many[max(k - 1, 0):k + 1]:
                start, period = min(place, other), abs(place - other)
                if ((REPEATS - 1) * period <= depth and period + depth >= MIN_WORDS
                        and classes[place] != classes[other]):
                    stretch = (start, start + period + depth)
                    runs[stretch] = min(period, runs.get(stretch, period))
        for place in few:
            many.insert(bisect_left(many, place), place)
        return many

    open_intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip(places.tolist(), shared.tolist()):
        interval = [place]
        while open_intervals and open_intervals[-1][0] >= depth:
            deeper, others = open_intervals.pop()
            if deeper:
                interval = merged(others, interval, deeper)
        open_intervals.append((depth, interval))
    return runs


def in_blocks(texts: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into stretches of at most ``BLOCK_WORDS`` words, or one text."""
    first, size = 0, 0
    for i, words in enumerate(texts):
        if size and size + len(words) > BLOCK_WORDS:
            yield first, i
            first, size = i, 0
        size += len(words)
    if first < len(texts):
        yield first, len(texts)


def runs_of_texts(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs of every text, by start and period, and its words without the repeated periods."""
    for first, last in in_blocks(texts):
        numbers, starts = number_words(texts[first:last])
        of_text = defaultdict(list)
        for (start, end), period in find_runs(numbers).items():
            i = int(np.searchsorted(starts, start, side="right")) - 1
            of_text[i].append((start - int(starts[i]), end - start, period))
        for i, words in enumerate(texts[first:last]):
            runs = sorted(of_text.get(i, ()), key=lambda run: (run[0], run[2]))
            if runs:
                repeated = np.zeros(len(words) + 1, dtype=np.int64)
                for start, length, period in runs:
                    repeated[start + period] += 1
                    repeated[start + length] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
            yield runs, b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    One row per input row: ``doc_id``, ``runs`` (start, length and period in
    words, by start and period) and ``collapsed``, the remaining words joined
    by single spaces.  Words end at ASCII white space.  Null, empty and blank
    texts have no runs and an empty ``collapsed``; other columns are ignored
    and repeated rows give repeated results.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            # Splitting bytes knows ASCII white space only, unlike splitting text.
            texts = [text.encode("utf-8", "surrogatepass").split() for text in rows["text"]]
            found = list(runs_of_texts(texts))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "collapsed": [text for _, text in found], "runs": [
                [dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found]})

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(search, f"doc_id long, collapsed string, runs array<{RUN}>")
            .select("doc_id", "runs", "collapsed"))


def strongest(runs: Column) -> Column:
    """The run with most periods; of equals the first one.  Null without runs."""
    def better(best: Column, run: Column) -> Column:
        # Fractions are compared by their cross products, so close ones never tie.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)
    return F.reduce(runs, F.lit(None).cast(RUN), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest one and hashes of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times length over period, rounded down.
    The five columns of the strongest run are null for texts without runs.
    """
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
