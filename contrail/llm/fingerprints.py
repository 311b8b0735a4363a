"""Short fingerprints of texts whose agreement estimates how many five-word runs two texts share.

One-permutation MinHash: every run of five words is hashed once.  The top bits of the hash choose one
of 128 bins, and each bin keeps its least hash.  A bin that no run fell into borrows from another: each
empty bin tries others in a random order of its own until one is not empty, so alike texts borrow alike.
Only the low 8 bits of each bin are kept.  Unequal bins agree in these by chance once in 256 times, which
``likeness`` takes off.

All of this is column expressions.  Python takes no part in a fingerprint.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
BINS, BITS = 128, 8
_VALUE_BITS = 63 - 7  # of a hash, after its sign and its bin
TRIES = 24
# The bins that each bin tries first, and factor and summand (modulo a prime) of the order of the rest.
_PRIME = 65_521
_draw = random.Random(5)
_TRIED = [[_draw.randrange(BINS) for _ in range(BINS)] for _ in range(TRIES)]
_FACTORS = [_draw.randrange(1, _PRIME) for _ in range(BINS)]
_SUMMANDS = [_draw.randrange(_PRIME) for _ in range(BINS)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body uses it."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _constants(values: list[int]) -> Column:
    """An array of constants, parsed at once: one column for each value would take seconds."""
    return F.expr(f"array({', '.join(map(str, values))})")


def _run_hashes(words: Column) -> Column:
    """The hashes of all runs of five words; fewer words are one run."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(hashed, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WORDS), lambda i: F.xxhash64(*[h[i + k] for k in range(WORDS)])))
    return F.when(F.size(words) >= WORDS, runs).otherwise(F.array(F.xxhash64(F.array_join(words, " "))))


def _bin(least: Column) -> Column:
    return F.shiftright(least, _VALUE_BITS)


def _least_per_bin(hashes: Column) -> Column:
    """The least hash of every bin that has any, in the order of the bins."""
    ordered = F.sort_array(F.transform(hashes, lambda h: h.bitwiseAND(F.lit((1 << 63) - 1))))
    return _let(ordered, lambda a: F.filter(a, lambda x, i: (i == 0) | (_bin(x) != _bin(a[F.greatest(i - 1, F.lit(0))]))))


def _bins(least: Column) -> Column:
    """The low bits of every bin, in the order of the bins."""
    low, full = (1 << BITS) - 1, 1 << BITS
    factors, summands = map(_constants, (_FACTORS, _SUMMANDS))
    tried = list(map(_constants, _TRIED))

    # Sorted by bin, entries stand at their bins' places; those that are not ``full`` are empty.
    own = F.transform(least, lambda x: (2 * full * _bin(x) + full).bitwiseOR(x.bitwiseAND(F.lit(low))))
    empty = F.transform(F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), F.transform(
        least, lambda x: _bin(x).cast("int"))), lambda b: b.cast("bigint") * (2 * full))
    placed = F.transform(F.sort_array(F.concat(own, empty)), lambda x: F.when(
        x.bitwiseAND(F.lit(full)) > 0, x.bitwiseAND(F.lit(low))))

    def rest(b: Column) -> Column:
        ranked = F.transform(least, lambda x: ((_bin(x) + 1) * factors[b] + summands[b]) % _PRIME * full
                             + x.bitwiseAND(F.lit(low)))
        return F.array_min(ranked).bitwiseAND(F.lit(low))

    return _let(placed, lambda p: F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(p[b], *[p[t[b]] for t in tried], rest(b))))


def fingerprint(text: Column) -> Column:
    """256 hexadecimal digits, two for each bin.

    Case and the kind of white space do not count.  Null and empty texts share a fingerprint.
    """
    words = F.split(F.lower(F.trim(F.translate(F.coalesce(text, F.lit("")), "\n\t\r", "   "))), " +")
    bins = _let(words, lambda w: _let(_least_per_bin(_run_hashes(w)), _bins))
    return F.array_join(F.transform(bins, lambda x: F.substring(F.hex(x.bitwiseOR(F.lit(1 << 20))), -2, 2)), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints; null if either is null."""
    both = F.concat(F.unhex(a), F.unhex(b))
    equal = _let(both, lambda x: F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(
        x, i, F.lit(1)) == F.substring(x, i + BINS, F.lit(1)))))
    chance = 1 / (1 << BITS)
    return F.when(both.isNotNull(), F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0)))
