"""Byte-level BPE encoding and decoding.

Merges follow their ranks: of all adjacent pairs the one with the lowest rank merges first, the
leftmost of equals.  Pairs wait in one bucket per rank.  A two-level bitmap says which buckets hold
anything, so the next rank is two find-first-set steps away, whatever the length of the text.  A
merge changes its neighbours' pairs; their old entries stay behind and are skipped when met.  A
word of n bytes takes about n log n steps, where scanning for the lowest pair would take n squared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.chunks import SPLIT_PATTERN, WordIds, read_ranks

IDS_SCHEMA = "array<int>"


class MergeQueue:
    """Splits one match of the split pattern into tokens by merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._of_bytes = [ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)]
        self._used = [0] * ((max(ranks.values(), default=0) >> 8) + 1)  # 256 ranks per word

    def tokens(self, piece: bytes) -> list[int]:
        find, of_bytes = self.ranks.get, self._of_bytes
        whole = find(piece)
        if whole is not None:
            return [whole]
        n, used, summary, waiting = len(piece), self._used, 0, {}
        pair = [of_bytes[a << 8 | b] for a, b in zip(piece, piece[1:])]
        for at, rank in enumerate(pair):
            if rank in waiting:
                waiting[rank].append(at)
            elif rank >= 0:
                waiting[rank] = [at]
                used[rank >> 8] |= 1 << (rank & 255)
                summary |= 1 << (rank >> 8)
        pair += (-1, -1)
        following, before = list(range(1, n + 2)), list(range(-1, n))
        while summary:
            word = (summary & -summary).bit_length() - 1
            bits = used[word]
            rank = word << 8 | (bits & -bits).bit_length() - 1
            bucket = waiting[rank]
            at = heappop(bucket)
            if not bucket:
                del waiting[rank]
                used[word] = bits = bits & (bits - 1)
                if not bits:
                    summary &= summary - 1
            if pair[at] != rank:
                continue  # a neighbour merged since
            gone = following[at]
            end = following[at] = following[gone]
            before[end] = at
            pair[gone] = pair[at] = -1
            for start, stop in ((before[at], end), (at, following[end])):
                if start < 0 or stop > n:
                    continue
                rank = pair[start] = find(piece[start:stop], -1)
                if rank in waiting:
                    heappush(waiting[rank], start)
                elif rank >= 0:
                    waiting[rank] = [start]
                    used[rank >> 8] |= 1 << (rank & 255)
                    summary |= 1 << (rank >> 8)
        out, at = [], 0
        while at < n:
            end = following[at]
            out.append(find(piece[at:end]))
            at = end
        return out


class Codec:
    """Encodes texts and decodes ids with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._queue = MergeQueue(ranks)
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._words = WordIds(self._merge)

    def _merge(self, text: str) -> list[int]:
        tokens = self._queue.tokens
        return [i for match in self._matches(text) for i in tokens(match.encode())]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self._words.ids(text), dtype="<u4")

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


_CODECS: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """This process's codec for a rank file; its word table serves all tasks of a worker."""
    if path not in _CODECS:
        _CODECS[path] = Codec(read_ranks(path))
    return _CODECS[path]


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``token_ids`` for every row, repeated rows included.

    A null text counts as empty and has no ids.  Other columns are not read.
    """
    source = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    kind = source.schema[0].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_path)
        for batch in rows:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [own.encode(text) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=[id_column, "token_ids"])

    return source.mapInArrow(batches, f"`{id_column}` {kind}, token_ids {IDS_SCHEMA}")


def decode(token_ids: Column | str, ranks_path: str) -> Column:
    """The bytes that a column of token ids stands for; null for null."""

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        own = codec(ranks_path)
        return pa.array((own.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in ids), pa.binary())

    return decoded(token_ids)
