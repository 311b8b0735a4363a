"""Documents that share most of their five-word passages, by the chosen-path method.

Every document is a set of shingles (runs of five words).  Starting from the whole set, a path picks
a few shingles by hash and branches into each; the hash depends on the path so far, so two documents
take the same branches where they share the shingles.  Similar sets meet at the end of some path;
others seldom do, even if they have a frequent passage in common.  Each run of the splitting finds
most links, and runs repeat until the wanted recall.  Sets that meet are compared in full.

Documents with equal sets count as one set from the start.  Paths where the same sets meet count
once.  A path where very many sets meet (thousands of versions of one text) is compared block by
block in many tasks.  Links are counted and joined into classes where they are found: the number of
rows handed on follows the number of sets, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import shared_root

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
BRANCHES, DEPTH = 4.0, 2
BLOCK = 512  # sets compared at once
SPREAD = 64  # places at which the sets of one class learn its id
EDGES = ".,;:!?\"'()[]{}|*#&%$-_"

_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hash of a word without its case and the punctuation around it; 0 if nothing is left."""

    def __missing__(self, raw: str) -> int:
        word = raw.strip(EDGES).lower()
        value = xxhash.xxh64_intdigest(word) or 1 if word else 0
        if len(self) >= 500_000:
            self.clear()
        self[raw] = value
        return value


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """The sorted 32-bit hashes of all runs of five words; a shorter text is one run."""
    raw = text.split()
    words = np.fromiter(map(hashes.__getitem__, raw), dtype=np.uint64, count=len(raw))
    words = words[words != 0]
    runs = max(1, len(words) - WORDS + 1)
    out = np.zeros(runs, dtype=np.uint64)
    for i in range(min(WORDS, len(words))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + runs]
    return np.unique((mix(out) >> np.uint64(32)).astype(np.uint32))


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    shared = BRANCHES * 2 * similarity / (1 + similarity)  # branches that such a pair has in common
    missed = 0.0
    for _ in range(DEPTH):
        missed = exp(-shared * (1 - missed))
    return max(1, ceil(log(1 - recall) / log(missed)))


def paths(own: np.ndarray, runs: int) -> np.ndarray:
    """The ends of the paths that a set takes in all runs."""
    share = min(_MASK, int(BRANCHES / len(own) * 2.0**64))
    items = own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    at = mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    for _ in range(DEPTH):
        drawn = mix(items[None, :] ^ at[:, None])
        at = np.unique(mix(drawn[drawn <= np.uint64(share)]))
    return at.astype(np.int64)


def read_sets(docs: DataFrame, runs: int, id_column: str, text_column: str) -> DataFrame:
    """For each row: a number, its id, its set's name, shingles and path ends."""
    source = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    kind = source.schema[0].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, row = WordHashes(), TaskContext.get().partitionId() << 33
        for batch in rows:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingles(text, hashes) for text in part.column(1).to_pylist()]
                numbers = pa.array(range(row, row := row + len(sets)), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [numbers, part.column(0), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array([paths(s, runs) for s in sets], pa.list_(pa.int64()))],
                    names=["row", "id", "name", "items", "paths"])

    return source.mapInArrow(batches, f"row bigint, id {kind}, name binary, items binary, paths array<bigint>")


def compare(sets: list[np.ndarray], ends: list[np.ndarray], end: int, side: np.ndarray, copies: np.ndarray,
            similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among sets that met at ``end``: for each set how many documents it links to, and a
    smaller-numbered set of its class (or itself).

    Only pairs of different sides are compared, or all where every side is 0.  A pair that meets at
    several path ends counts at the least of these.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    at_item = _Holders(sets)
    # Pairs that also meet at a smaller end have been counted there.
    at_end = _Holders([e[e < end] for e in ends])
    links, root = np.zeros(n, dtype=np.int64), np.arange(n)
    for i in range(n - 1):
        shared = at_item.shared(i)[i + 1:]
        close = shared >= similarity * (size[i] + size[i + 1:] - shared) - 1e-9
        if side.any():
            close &= side[i + 1:] != side[i]
        if not close.any():
            continue
        near = np.flatnonzero(close) + i + 1
        if (root[near] != root[i]).any():
            joined = np.append(root[near], root[i])
            root[np.isin(root, joined)] = joined.min()
        new = near[at_end.shared(i)[near] == 0]
        links[i] += copies[new].sum()
        links[new] += copies[i]
    return links, root


class _Holders:
    """Which lists hold each value."""

    def __init__(self, lists: list[np.ndarray]):
        self.n, size = len(lists), [len(x) for x in lists]
        _, self.value = np.unique(np.concatenate(lists), return_inverse=True)
        self.starts = np.concatenate([[0], np.cumsum(size)])
        self.lists = np.repeat(np.arange(self.n), size)[np.argsort(self.value, kind="stable")]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.value))]) if len(self.value) else self.starts

    def shared(self, i: int) -> np.ndarray:
        """How many values each list has in common with list ``i``."""
        own = self.value[self.starts[i]:self.starts[i + 1]]
        if not len(own):
            return np.zeros(self.n, dtype=np.int64)
        return np.bincount(np.concatenate([self.lists[self.first[k]:self.first[k + 1]] for k in own]), minlength=self.n)


def find_links(met: DataFrame, similarity: float) -> DataFrame:
    """Per set and place where it met others: documents it links to there, and a set of its class."""

    def grouped(table: pa.Table) -> pa.Table:
        names, sides = table.column("name").to_pylist(), table.column("side").to_numpy()
        order = sorted(range(len(names)), key=names.__getitem__)
        sets = [np.frombuffer(s, dtype=np.uint32) for s in table.column("items").to_pylist()]
        ends = [np.array(p) for p in table.column("ends").to_pylist()]
        links, root = compare([sets[i] for i in order], [ends[i] for i in order], table.column("end")[0].as_py(),
                              sides[order], table.column("copies").to_numpy()[order], similarity)
        names = [names[i] for i in order]
        linked = [i for i in range(len(names)) if links[i] or root[i] != i]
        return pa.table({"name": pa.array([names[i] for i in linked], pa.binary()),
                         "other": pa.array([names[root[i]] for i in linked], pa.binary()),
                         "links": pa.array([int(links[i]) for i in linked], pa.int64())})

    return met.groupBy("end", "pair").applyInArrow(grouped, "name binary, other binary, links bigint")


def components(edges: DataFrame) -> DataFrame:
    """``name`` and ``root``, the least name that edges (name, other) lead to, for every linked name."""
    both = edges.where("name <> other").select("name", "other")
    both = both.union(both.select("other", "name")).distinct().checkpoint()
    roots = both.groupBy("name").agg(F.min("other").alias("root")).select(
        "name", F.least("name", "root").alias("root")).checkpoint()
    while True:
        near = both.join(roots.withColumnRenamed("name", "other"), "other").groupBy("name").agg(
            F.min("root").alias("near"))
        lower = roots.join(near, "name").select("name", "root", F.least("root", "near").alias("next"))
        # A root's own root is nearer still: paths halve in each round.
        jump = roots.select(F.col("name").alias("next"), F.col("root").alias("further"))
        after = lower.join(jump, "next", "left").select(
            "name", "root", F.least("next", F.coalesce("further", "next")).alias("next")).checkpoint()
        if after.where("next <> root").isEmpty():
            return roots
        roots = after.select("name", F.col("next").alias("root"))


def join(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """``id_column``, ``class_id`` and ``n_links`` for every row.

    Two documents are linked if the Jaccard similarity of their sets of five-word runs is
    ``similarity`` or more; case and punctuation around words do not count.  ``n_links`` counts the
    other rows that a row is linked to.  A class is what links connect; its id is its least document
    id.  Null and empty texts are all alike and form one class.  Rows without an id get their class
    as others do.
    """
    shared_root(docs.sparkSession)
    rows = read_sets(docs, runs_for(recall, similarity), id_column, text_column).checkpoint()
    # ``row`` names one row of each set, so that copies need not come together again.
    sets = rows.groupBy("name").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.min("row").alias("row"))
    taken = rows.join(sets.select("row", "copies"), "row").select("row", "name", "copies", F.explode("paths").alias("end"))
    # Path ends where the same sets meet agree in these sums; one of them is enough.
    meetings = taken.groupBy("end").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("sum"),
                                        F.min("row").alias("least")).where("n > 1")
    kept = meetings.groupBy("n", "sum", "least").agg(F.min("end").alias("end")).select(
        "end", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    member = taken.join(kept, "end").groupBy("row", "copies").agg(F.collect_list(F.struct("end", "blocks")).alias("at"))
    full = member.join(rows.select("row", "name", "items"), "row")
    met = full.select("name", "items", "copies", F.array_sort("at.end").alias("ends"), F.explode("at").alias("at")).select(
        "name", "items", "copies", "ends", "at.*", F.pmod(F.xxhash64("name", "at.end"), "at.blocks").cast("int").alias("block"))
    # Each pair of blocks is a group of its own; a block also meets itself.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        (F.least("block", other) * F.col("blocks") + F.greatest("block", other)).alias("pair"),
        F.when(other == F.col("block"), 0).when(other > F.col("block"), 1).otherwise(2).alias("side")))
    met = met.withColumn("to", F.explode(pairs)).select("end", "to.*", "name", "items", "copies", "ends")
    links = find_links(met, similarity).checkpoint()

    roots = components(links)
    counted = links.groupBy("name").agg(F.sum("links").alias("links"))
    linked = sets.join(roots, "name").select("name", "first_id", "root", F.pmod(F.hash("name"), F.lit(SPREAD)).alias("part"))
    # One class may hold most sets, so its id goes to several places where they learn it.
    ids = linked.groupBy("root").agg(F.min("first_id").alias("class_id")).select(
        "root", "class_id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    known = linked.join(ids, ["root", "part"]).select("name", "root", "class_id")
    named = sets.join(known, "name", "left").join(counted, "name", "left").select(
        "name", F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select(F.col("id").alias(id_column), "name").join(named, "name").select(id_column, "class_id", "n_links")
