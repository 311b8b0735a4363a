"""Pack documents into sequences of a fixed number of tokens, as few as possible.

Best fit runs in rounds, for all documents together.  Documents and gaps are sorted by size.  In each
round every document goes for the smallest gap that holds it; where several want one gap, the longer
document wins; the gaps shrink, and the rest tries again.  When nothing fits, as many sequences open
as the remaining tokens need at least, each with one of the longest documents in it.

Documents of one length are interchangeable, and so are gaps of one size.  The rounds therefore work
on counts per size (at most as many as a sequence has tokens), whatever the number of documents.
Spark counts the lengths, numbers the documents of each length without bringing them together, and
gives each number its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.chunks import SPLIT_PATTERN, WordIds, read_ranks
from contrail.operators.lookup import bounded_broadcast
from contrail.session import shared_root

SEQUENCE_TOKENS = 2048
WORDS_KEPT = 200_000  # with their ids, for as long as the worker lives
PLACES_SCHEMA = "length bigint, first bigint, last bigint, sequence_id bigint, offset bigint"

_WORDS: dict[str, WordIds] = {}


def word_ids(ranks_path: str) -> WordIds:
    """This process's table of token ids per word."""
    if ranks_path not in _WORDS:
        _WORDS[ranks_path] = WordIds(tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={}).encode_ordinary, WORDS_KEPT)
    return _WORDS[ranks_path]


def pieces(docs: DataFrame, ranks_path: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's pieces: its token ids and then ``end_id``, cut only if longer than a sequence.

    All pieces but the first are full sequences.  ``task`` and ``nth`` number the pieces of one
    length within a task.
    """
    source = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    kind = source.schema[0].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = word_ids(ranks_path), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in rows:
            row, out = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = words.ids(text) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1
                    row.append(i)
                    out.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), task, seen[length]))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            columns = np.array(out, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *map(pa.array, columns)],
                names=[id_column, "piece", "start", "length", "ids_crc32", "task", "nth"])

    return source.mapInArrow(batches, f"`{id_column}` {kind}, piece bigint, start bigint, length bigint, "
                                      "ids_crc32 bigint, task bigint, nth bigint")


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` documents: (length, first, last, sequence, offset).

    Documents number ``first`` to ``last`` of a length (from 0, the last exclusive) go to the
    sequences from ``sequence`` on, one to each, at ``offset``.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    placed = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: runs of (first sequence, number of sequences)
    out, opened = [], 0

    def put(length: int, runs: list[tuple[int, int]], gap: int, into: dict[int, list[tuple[int, int]]]) -> None:
        """Put documents of one length into runs of equal gaps until either is used up."""
        while runs and left[length]:
            sequence, n = runs.pop()
            used = min(n, left[length])
            if used < n:
                runs.append((sequence + used, n - used))
            out.append((length, placed[length], placed[length] + used, sequence, capacity - gap))
            placed[length] += used
            left[length] -= used
            if gap > length:
                into.setdefault(gap - length, []).append((sequence, used))

    while any(left.values()):
        new = ceil(sum(length * n for length, n in left.items()) / capacity)
        for length in left:
            if new and left[length]:
                used = min(new, left[length])
                put(length, [(opened, used)], capacity, gaps)
                opened, new = opened + used, new - used
        while True:
            sizes = np.array(sorted(g for g, runs in gaps.items() if runs), dtype=np.int64)
            shrunk: dict[int, list[tuple[int, int]]] = {}
            for length in [length for length, n in left.items() if n]:
                at = np.searchsorted(sizes, length)
                if at < len(sizes):
                    put(length, gaps[int(sizes[at])], int(sizes[at]), shrunk)
            for gap, runs in shrunk.items():
                gaps.setdefault(gap, []).extend(runs)
            smallest = min((length for length, n in left.items() if n), default=capacity + 1)
            if max((g for g, runs in gaps.items() if runs), default=0) < smallest:
                break
    return out


def pack(docs: DataFrame, ranks_path: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: ``id_column``, piece, start, length, ids_crc32, sequence_id and offset.

    A null or empty text is one piece that holds ``end_id`` alone.  Repeated rows are packed each.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    shared_root(spark)
    cut = pieces(docs, ranks_path, end_id, capacity, id_column, text_column).checkpoint()
    per_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = cut.join(offsets, ["length", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    # One row per length: at most ``capacity`` rows.
    counts = {r[0]: r[1] for r in per_task.groupBy("length").agg(F.sum("n")).collect()}
    places = bounded_broadcast(spark.createDataFrame(best_fit(counts, capacity), PLACES_SCHEMA))
    p, n = places.alias("p"), numbered.alias("n")
    return n.join(p, (F.col("n.length") == F.col("p.length")) & (F.col("n.number") >= F.col("p.first"))
                  & (F.col("n.number") < F.col("p.last"))).select(
        f"n.{id_column}", "n.piece", "n.start", "n.length", "n.ids_crc32",
        (F.col("p.sequence_id") + F.col("n.number") - F.col("p.first")).alias("sequence_id"), "p.offset")
