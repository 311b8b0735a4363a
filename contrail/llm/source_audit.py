"""How the sources of each language differ in the words that they use.

A source's distance to another is summed over all kept terms; the terms that set a source apart from
its language are ranked.  For those, each batch keeps only a skyband: a term drops out once ten
others are at least as frequent in the source, at most as frequent in the language and earlier in UTF-8
order, since all ten must rank before it whatever the totals are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import byte_words
from contrail.operators.lookup import small_result
from contrail.operators.topk import top_k_per_group
from contrail.session import fresh_dir

_SMALL = byte_words.small_letters()
_IS_TERM = byte_words.marked(bytes([*range(0x61, 0x7B), *range(0x80, 0x100)]))
_MOST_ROWS = 500_000  # held by a task before it sums them and passes them on


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term by language and source, and the number of texts that hold it."""
    names = ["lang", "source", "term", "n", "texts"]
    held: list[pa.Table] = []
    rows = 0
    for batch in byte_words.slices(batches, "text"):
        data, begins = byte_words.joined(batch["text"])
        found = []
        for at, part in byte_words.parts(_SMALL[data], ~_IS_TERM):
            words = byte_words.find(part, _IS_TERM)
            row = np.searchsorted(begins, words.start + at, side="right") - 1
            terms = pa.table({"row": row, "term": byte_words.cut(part, words.start, words.end).cast(pa.string())})
            found.append(terms.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")]))
        # A long text lies in several parts, but counts once for each of its terms.
        by_text = pa.concat_tables(found).group_by(["row", "term"], use_threads=False).aggregate([("count_all", "sum")])
        row = by_text["row"]
        held.append(pa.table({"lang": pa.chunked_array([batch["lang"]]).take(row),
                              "source": pa.chunked_array([batch["source"]]).take(row), "term": by_text["term"],
                              "n": by_text["count_all_sum"], "texts": pa.array([1] * len(row), pa.int64())}))
        rows += len(row)
        if rows > _MOST_ROWS:
            held, rows = [_summed(held, names)], 0
            if len(held[0]) > _MOST_ROWS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _summed(held, names).to_batches()


def _summed(tables: list[pa.Table], names: list[str]) -> pa.Table:
    *keys, n, texts = names
    sums = pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([(n, "sum"), (texts, "sum")])
    return sums.rename_columns(names)


def term_counts(docs: DataFrame) -> DataFrame:
    """Rows (lang, source, term, n, texts), one for each term of a source, with a term's rows in one partition."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    found = texts.mapInArrow(_tally, "lang string, source string, term string, n long, texts long")
    # Tasks have summed their rows already, so one shuffle serves this sum and the one over sources.
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def parts_per_billion(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """floor(10**9 * count / size), three digits at a time so that nothing passes 64 bits."""
    whole, rest = np.divmod(count, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole


def frequency(count: np.ndarray, terms: np.ndarray, kinds: int) -> np.ndarray:
    """Smoothed frequency of a term with ``count`` of ``terms`` occurrences, ``kinds`` different terms in all."""
    return 1 + parts_per_billion(count + 2, terms + 2 * kinds)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def skyband(n: np.ndarray, total: np.ndarray, place: np.ndarray, most: int) -> np.ndarray:
    """The rows that fewer than ``most`` others dominate: by a higher ``n``, a lower ``total``, an earlier ``place``."""
    def dominators(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        above = ((n[others][:, None] >= n[rows]) & (total[others][:, None] <= total[rows])
                 & (place[others][:, None] <= place[rows]))
        return above.sum(axis=0) - np.isin(rows, others)

    rows = np.arange(len(n))
    # A few rows that are frequent for their total rule most others out; the rest is compared row by row.
    strong = np.argsort(-(n * (n / total)), kind="stable")[:100]
    rows = rows[dominators(rows, strong) < most]
    rows = rows[np.lexsort((place[rows], total[rows], -n[rows]))]
    kept = np.empty(len(rows), np.int64)
    size = 0
    for row in rows:
        others = kept[:size]
        if np.count_nonzero((total[others] <= total[row]) & (place[others] <= place[row])) < most:
            kept[size] = row
            size += 1
    return kept[:size]


class _Language:
    """What a task needs to know of a language: its sources with their number of kept terms."""

    def __init__(self, rows: pd.DataFrame):
        self.place = {name: i for i, name in enumerate(rows["source"])}
        self.names = rows["source"].to_numpy()
        self.terms = rows["terms"].to_numpy(np.int64)
        self.kinds = int(rows["kinds"].iloc[0])
        self.total = int(self.terms.sum())

    def counts(self, by: pd.Series) -> np.ndarray:
        """A row for each term and a column for each source."""
        sizes = by.map(len).to_numpy()
        out = np.zeros((len(by), len(self.names)), np.int64)
        entries = [entry for entries in by for entry in entries]
        out[np.repeat(np.arange(len(by)), sizes), [self.place[e["source"]] for e in entries]] = [e["n"] for e in entries]
        return out


def audit(docs: DataFrame, least_texts: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    A term is a run of letters and characters beyond ASCII, with A-Z as small letters; it counts if at
    least ``least_texts`` texts of the language hold it.  A term's frequency p in a source, or q in
    another or the whole language, is smoothed and in parts per billion; the terms' divergence is
    (p - q)**2 / (p + q), rounded down.  Nulls are read as empty texts, languages and sources.

    Part ``pair`` has a row for every other source of the language, part ``term`` the ``top`` terms that are
    more frequent in the source than in the language.  Returns lang, source, part, item, value and rank.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "source-audit")
    by_source = (term_counts(docs).groupBy("lang", "term")
                 .agg(F.sum("texts").alias("texts"), F.collect_list(F.struct("source", "n")).alias("by"))
                 .where(F.col("texts") >= least_texts).select("lang", "term", "by"))
    by_source.write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = terms.select("lang", F.inline("by")).groupBy("lang", "source").agg(F.sum("n").alias("terms"))
    kinds = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kinds"))
    groups = small_result(groups.join(sizes, ["lang", "source"], "left").join(kinds, "lang", "left")
                          .na.fill(0, ["terms", "kinds"]))
    # The result has a row for every pair of sources, so the list of sources itself is short.
    languages = {lang: _Language(rows.sort_values("source"))
                 for lang, rows in groups.toPandas().groupby("lang")}

    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                known = languages[lang]
                p = frequency(known.counts(rows["by"]), known.terms, known.kinds)
                table = sums.setdefault(lang, np.zeros((len(known.names),) * 2, np.int64))
                for i in range(len(known.names)):
                    table[i, i + 1:] += divergence(p[:, [i]], p[:, i + 1:]).sum(axis=0)
        for lang, table in sums.items():
            names = languages[lang].names
            both = table + table.T
            for i, name in enumerate(names):
                yield pd.DataFrame({"lang": lang, "source": name, "item": names, "value": both[i]})

    def telling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                known = languages[lang]
                n = known.counts(rows["by"])
                total = n.sum(axis=1)
                q = frequency(total, np.int64(known.total), known.kinds)
                more = (n > 0) & (frequency(n, known.terms, known.kinds) > q[:, None])
                terms = rows["term"].to_numpy()
                place = np.empty(len(terms), np.int64)
                place[sorted(range(len(terms)), key=[t.encode() for t in terms].__getitem__)] = np.arange(len(terms))
                for i, name in enumerate(known.names):
                    at = np.flatnonzero(more[:, i])
                    at = at[skyband(n[at, i], total[at], place[at], top)]
                    yield pd.DataFrame({"lang": lang, "source": name, "term": terms[at], "n": n[at, i], "total": total[at]})

    summed = (terms.mapInPandas(distances, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .join(summed, ["lang", "source", "item"], "left").na.fill(0, ["value"]))

    whole = groups.groupBy("lang").agg(F.sum("terms").alias("all_terms"))
    bands = (terms.mapInPandas(telling, "lang string, source string, term string, n long, total long")
             .join(groups, ["lang", "source"]).join(whole, "lang"))
    bands = (bands.withColumn("p", _frequency("n", "terms")).withColumn("q", _frequency("total", "all_terms"))
             .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    order = [F.desc("value"), F.asc("item")]
    ranked = [top_k_per_group(rows, ["lang", "source"], order, most, "rank")
              .select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
              for part, rows, most in (("pair", pairs, 2**31 - 1), ("term", bands, top))]
    return ranked[0].unionByName(ranked[1])


def _frequency(count: str, terms: str) -> Column:
    return F.expr(f"1 + (cast({count} + 2 as decimal(19, 0)) * 1000000000) div ({terms} + 2 * kinds)")
