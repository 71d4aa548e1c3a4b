"""Main text of web pages, with one inferred wrapper per host.

Tasks first merge pages of the same host and structure, so what is shuffled
follows the number of different layouts, not of pages, and a host with very
many pages is no heavier than others.  Each host's layouts are then aligned
into one wrapper, and every page is read against the wrapper of its host: texts
that belong to the template are left out, inside the article too.  Tags and
class names only tell which slots are the article.

Null or empty pages and pages without an article give an empty text.  Pages
without a usable address share one wrapper.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.wrappers import Item, Text, aligned, few, main_text, page_items, read_page, template_texts
from quire.operators.store import materialize
from quire.sources.tables import read_table

#: Layouts that a task gathers before passing them on.
HELD_LAYOUTS = 20_000

LAYOUT = ("host string, tokens array<string>, repeated array<boolean>, shared array<array<long>>, seen array<long>, "
          "pages long")


def text_hashes(texts: list[Text]) -> list[int]:
    """A number for each text."""
    return [xxhash.xxh3_64_intdigest(t.text) >> 1 for t in texts]


def host_of(url: Column) -> Column:
    """Lower-case host name of an address, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))


def layouts(pages: DataFrame) -> DataFrame:
    """Distinct layouts per host, merged inside each task, with the number of pages."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, tuple[list[frozenset], frozenset, int]] = {}

        def rows() -> pd.DataFrame:
            out = [(host, list(tokens), list(marks), [list(x) for x in shared], list(seen), n)
                   for (host, tokens, marks), (shared, seen, n) in held.items()]
            held.clear()
            return pd.DataFrame(out, columns=["host", "tokens", "repeated", "shared", "seen", "pages"])

        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                tokens, texts = read_page(page)
                hashes = text_hashes(texts)
                seen = frozenset([xxhash.xxh3_64_intdigest(repr(hashes)) >> 1])  # copies count once
                items = page_items(tokens, hashes)
                key = host, tuple(i.token for i in items), tuple(i.repeated for i in items)
                shared, n = [i.shared for i in items], 1
                if key in held:
                    before, others, pages_before = held[key]
                    shared, seen, n = [a & b for a, b in zip(before, shared)], few(others | seen), pages_before + 1
                held[key] = shared, seen, n
            if len(held) >= HELD_LAYOUTS:
                yield rows()
        yield rows()

    return pages.select(host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        merge, LAYOUT)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host: ``tokens``, which of them are ``optional``, and the hashes of their ``template`` texts.

    Parts that repeat themselves are folded into one.
    """
    def infer(group: pd.DataFrame) -> pd.DataFrame:
        ties = group["tokens"].map(" ".join) + group["repeated"].map(lambda marks: "".join("01"[bool(m)] for m in marks))
        group = group.iloc[np.lexsort([ties.to_numpy(str), -group["pages"].to_numpy()])]
        wrapper: list[Item] = []
        columns = (group[c] for c in ("tokens", "repeated", "shared", "seen"))
        for i, (tokens, marks, shared, seen) in enumerate(zip(*columns)):
            seen = frozenset(map(int, seen))
            page = [Item(t, frozenset(map(int, s)), seen, repeated=bool(m)) for t, m, s in zip(tokens, marks, shared)]
            wrapper = aligned(wrapper, page) if i else page
        return pd.DataFrame({
            "host": [group["host"].iloc[0]], "tokens": [[i.token for i in wrapper]],
            "optional": [[i.optional for i in wrapper]], "template": [[sorted(i.template) for i in wrapper]]})

    merged = layouts(pages).groupBy("host", "tokens", "repeated").agg(
        F.sum("pages").alias("pages"),
        F.expr("aggregate(collect_list(shared), cast(null as array<array<bigint>>), (a, x) -> if(a is null, x, "
               "zip_with(a, x, (p, q) -> array_intersect(p, q))))").alias("shared"),
        F.array_distinct(F.flatten(F.collect_set("seen"))).alias("seen"))
    return merged.groupBy("host").applyInPandas(
        infer, "host string, tokens array<string>, optional array<boolean>, template array<array<long>>")


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``; one row per input row."""

    @F.pandas_udf("string")
    def read(htmls: pd.Series, tokens: pd.Series, optional: pd.Series, template: pd.Series) -> pd.Series:
        out = []
        for page, wrapper, free, known in zip(htmls, tokens, optional, template):
            found, texts = read_page(page)
            fixed = {} if known is None else {i: set(map(int, part)) for i, part in enumerate(known) if len(part)}
            marks = [False] * len(texts)
            if fixed:
                marks = template_texts(tuple(wrapper), tuple(map(bool, free)), fixed, found, text_hashes(texts))
            out.append(main_text(texts, marks))
        return pd.Series(out, dtype=object)

    known = wrappers.select(F.col("host").alias("of"), "tokens", "optional", "template")
    joined = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).join(
        known, host_of(F.col("url")) == F.col("of"), "left")
    return joined.select("page_id", "url", read("html", "tokens", "optional", "template").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    pages = read_table(spark, folder, "pages")
    return extract_text(pages, materialize(host_wrappers(pages), "wrappers"))
