"""Phrases whose words keep together more than chance would have it.

Each language's texts are cut into chunks that begin wherever a word's hash says so, so that repeated
passages give the same chunks.  A chunk also holds the few words after its end; a phrase belongs to
the chunk that it begins in, so none is lost or counted twice.  Phrases are then counted inside each
distinct chunk, weighted by how often the chunk occurs.

A phrase cannot be more frequent than its parts.  Three passes therefore mark the frequent words, the
frequent pairs of these and the frequent triples of those, in bit tables of a fixed size.  Only phrases
made of marked parts are counted exactly.  Two phrases that share a bit cost work but change no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import byte_words
from contrail.llm.byte_words import LINE_FEED
from contrail.operators.lookup import small_result
from contrail.operators.topk import top_k_per_group
from contrail.session import fresh_dir

LONGEST = 5
# One word in so many begins a chunk.
CHUNK_WORDS = 64
# Phrases of up to this length are marked before any are counted exactly.
MARKED_LENGTH = 3
# Bits in the table of frequent phrases of one length (16 MB), which the tasks receive whole.
FILTER_BITS = 1 << 27
KEY_BITS = 40  # of a phrase's hash, while frequent ones are sought
BITMAP_BITS = 1 << 15  # what one value of Spark's bitmap functions holds

_PUNCTUATION = b".,;:!?\n\v\f\r"
_IS_BREAK = byte_words.marked(b"\n")
_IS_WORD = ~byte_words.marked(b"\n ")


def _plain() -> np.ndarray:
    """Small letters, a line feed for what ends a piece, and a space for a blank."""
    table = byte_words.small_letters()
    table[list(_PUNCTUATION)] = LINE_FEED
    table[9] = 32
    return table


_PLAIN = _plain()


def _piece_ends(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each word, the number of the first word beyond its piece."""
    piece = np.searchsorted(np.flatnonzero(data == LINE_FEED), start)
    return np.searchsorted(piece, piece, side="right")


def _cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in byte_words.slices(batches, "text"):
        data, begins = byte_words.joined(batch["text"])
        data = _PLAIN[data]
        for at, part in byte_words.parts(data, _IS_BREAK):
            words = byte_words.find(part, _IS_WORD)
            if not len(words.start):
                continue
            row = np.searchsorted(begins, words.start + at, side="right") - 1
            opens = words.hash % np.uint64(CHUNK_WORDS) == 0
            opens |= np.diff(row, prepend=-1) != 0
            first = np.flatnonzero(opens)
            after = np.append(first[1:], len(opens))
            beyond = np.minimum(after + LONGEST - 1, _piece_ends(part, words.start)[after - 1])
            chunks = byte_words.cut(part, words.start[first], words.end[beyond - 1])
            found = pa.table({"lang": batch["lang"].take(pa.array(row[first])), "chunk": chunks,
                              "own": pa.array(after - first, pa.int32())})
            counted = found.group_by(["lang", "chunk", "own"], use_threads=False).aggregate([([], "count_all")])
            yield from counted.rename_columns(["lang", "chunk", "own", "copies"]).to_batches()


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks (lang, chunk, own, copies): ``own`` words are the chunk's, the rest the next one's."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.regexp_replace("text", "[ \\t]{2,}", " ").alias("text"))
    chunks = texts.mapInArrow(_cut_chunks, "lang string, chunk binary, own int, copies long")
    return chunks.groupBy("lang", "chunk", "own").agg(F.sum("copies").alias("copies"))


class _Chunks:
    """The words of some distinct chunks, and which phrases begin in them."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, begins = byte_words.joined(batch["chunk"])
        self.words = byte_words.find(self.data, _IS_WORD)
        start = self.words.start
        self.row = np.searchsorted(begins, start, side="right") - 1
        place = np.arange(len(start)) - np.searchsorted(start, begins)[self.row]
        self.owned = place < np.asarray(batch["own"])[self.row]
        self.piece_end = _piece_ends(self.data, start)
        self.copies = np.asarray(batch["copies"])[self.row]
        self.key = byte_words.mixed(self.words.hash ^ np.asarray(batch["salt"]).astype(np.uint64)[self.row])

    def phrases(self, length: int, tables: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1, 2, ... ``length`` words: keys, and which begin here and have only marked parts."""
        key, fits = self.key, np.ones(len(self.key), bool)
        place = np.arange(len(key))
        for words in range(1, length + 1):
            if words > 1:
                key = byte_words.mixed(key * np.uint64(3) + _shifted(self.key, words - 1))
                fits = fits & _shifted(fits, 1) & (place + words <= self.piece_end)
            if words <= len(tables):
                bit = key % np.uint64(FILTER_BITS)
                table = tables[words - 1]
                fits &= (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            yield key, fits & self.owned


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.append(values[by:], np.zeros(min(by, len(values)), values.dtype))


def _mark_frequent(chunks: DataFrame, least: int, tables: list[np.ndarray]) -> np.ndarray:
    """A bit for every phrase that occurs ``least`` times and is one word longer than those marked so far."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_words.slices(batches, "chunk"):
            part = _Chunks(batch)
            *_, (key, chosen) = part.phrases(len(tables) + 1, tables)
            key = key[chosen] % np.uint64(1 << KEY_BITS)
            found = pa.table({"key": key.view(np.int64), "n": part.copies[chosen]})
            counted = found.group_by("key", use_threads=False).aggregate([("n", "sum")])
            yield from counted.rename_columns(["key", "n"]).to_batches()

    counts = chunks.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    bit = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    blocks = (counts.where(F.col("n") >= least)
              .groupBy(F.shiftright(bit, BITMAP_BITS.bit_length() - 1).alias("block"))
              .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(BITMAP_BITS - 1))).alias("bits")))
    table = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for block, bits in blocks.toLocalIterator():  # FILTER_BITS in all, however many phrases there are
        table[block] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def phrase_counts(chunks: DataFrame, least: int) -> DataFrame:
    """Exact counts (lang, phrase, n) of all phrases of one to five words that occur ``least`` times."""
    salted = chunks.select("*", F.xxhash64("lang").alias("salt"))
    tables: list[np.ndarray] = []
    for _ in range(MARKED_LENGTH):
        tables.append(_mark_frequent(salted, least, tables[:]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_words.slices(batches, "chunk"):
            part = _Chunks(batch)
            found = []
            for length, (_, chosen) in enumerate(part.phrases(LONGEST, tables), 1):
                at = np.flatnonzero(chosen)
                phrases = byte_words.cut(part.data, part.words.start[at], part.words.end[at + length - 1])
                found.append(pa.table({"lang": batch["lang"].take(pa.array(part.row[at])),
                                       "phrase": phrases.cast(pa.string()), "n": part.copies[at]}))
            counted = pa.concat_tables(found).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
            yield from counted.rename_columns(["lang", "phrase", "n"]).to_batches()

    counts = salted.mapInArrow(count, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Letters A-Z count as small ones; punctuation and line ends part the text into pieces that no phrase
    spans.  A phrase of two to five words counts from ``least`` occurrences.  Cutting it in two gives
    1000 * a * n / (l * r), rounded down, from the occurrences ``a`` of the phrase, ``l`` and ``r`` of its
    parts, and ``n`` of all words; the lowest-scoring cut counts.  A phrase that never occurs outside some
    longer one is left out.  A null text is empty and a null language is ``und``.  Other columns are ignored.

    Returns lang, rank, phrase, a, l, r, n and score.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "collocations")
    chunk_dictionary(docs).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    phrase_counts(chunks, least).write.parquet(f"{folder}/phrases")
    tokens = F.split("phrase", " ")
    counts = spark.read.parquet(f"{folder}/phrases").withColumn("words", F.size(tokens))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("copies")).alias("n"))

    def words(start: int | Column, length: Column) -> Column:
        return F.array_join(F.slice(tokens, start, length), " ")

    # What a phrase loses by one word at either end occurs at least as often as the phrase itself.
    shorter = F.explode(F.array(words(1, F.col("words") - 1), words(2, F.col("words") - 1)))
    inside = (counts.where("words > 2").select("lang", shorter.alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    candidates = (counts.where("words > 1").join(inside, ["lang", "phrase"], "left")
                  .where("longer is null or longer < n").select("lang", "phrase", "words", F.col("n").alias("a")))

    cuts = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    halves = candidates.select("*", cuts).select(
        "lang", "phrase", "a", "k", words(1, F.col("k")).alias("left"),
        words(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    sizes = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("size"))
    known = (halves.join(sizes.withColumnsRenamed({"part": "left", "size": "l"}), ["lang", "left"])
             .join(sizes.withColumnsRenamed({"part": "right", "size": "r"}), ["lang", "right"])
             .join(small_result(totals), "lang"))
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    lowest = (known.select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min("cut").alias("cut")))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top_k_per_group(scored, ["lang"], order, top, "rank").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
