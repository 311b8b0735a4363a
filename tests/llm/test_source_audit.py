"""The source audit against exact arithmetic over every term and pair of sources."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from contrail.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, n long"


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small)
        texts[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, source in counts:
        kept = [t for t, n in texts[lang].items() if n >= least]
        sources = [s for at, s in counts if at == lang]

        def frequencies(names):
            n = {t: sum(counts[lang, s][t] for s in names) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 2) // (sum(n.values()) + 2 * len(kept)) for t in kept}

        p, whole = frequencies([source]), frequencies(sources)
        found = {"pair": [(-sum((p[t] - q[t])**2 // (p[t] + q[t]) for t in kept), s.encode())
                          for s in sources if s != source for q in [frequencies([s])]],
                 "term": [(-((p[t] - whole[t])**2 // (p[t] + whole[t])), t.encode())
                          for t in kept if counts[lang, source][t] and p[t] > whole[t]]}
        for part, most in (("pair", len(sources)), ("term", top)):
            out += [(lang, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(sorted(found[part])[:most], 1)]
    return sorted(out)


def test_audit_equals_exact_arithmetic(spark):
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ["Ab", "cd", "Éf", "日", "z"] for b in "abcdefgh"]
    rows = []
    for i in range(240):
        size = rng.integers(0, 40)
        chosen = [words[j] for j in np.minimum(rng.geometric(0.08 + 0.03 * (i % 5), size), len(words)) - 1]
        rows.append((i, " 1".join(chosen), ["en", None, "de"][i % 3], [None, "s1", "s2", "S3", ""][i % 5], 0))
    rows += [(900, None, "en", "empty", 0), (901, "rare words", "xx", "alone", 0), (902, "rare", "xx", "other", 0)]
    rows += [(903, "Ab1cd " * 400_000, "en", "long", 0)]  # spans several parts, and is one text all the same
    got = sorted(tuple(r) for r in source_audit.audit(spark.createDataFrame(rows, SCHEMA), 10, 10).collect())
    assert got == expected(rows, 10, 10)


def test_no_texts_give_no_rows(spark):
    assert source_audit.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_frequencies_are_exact_beyond_64_bits():
    count, size = np.array([3 * 10**14 + 7]), np.array([9 * 10**14 + 1])
    assert source_audit.parts_per_billion(count, size)[0] == 10**9 * int(count[0]) // int(size[0])


def test_the_skyband_holds_every_row_that_may_rank():
    rng = np.random.default_rng(1)
    n, total, place = rng.integers(1, 40, 900), rng.integers(40, 300, 900), rng.permutation(900)
    kept = set(source_audit.skyband(n, total, place, 4).tolist())
    for row in range(900):
        above = ((n >= n[row]) & (total <= total[row]) & (place <= place[row])).sum() - 1
        assert (row in kept) == (above < 4)
