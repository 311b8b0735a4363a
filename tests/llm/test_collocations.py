"""Collocations against a count of every phrase of every text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import byte_words, collocations

SCHEMA = "doc_id long, text string, lang string, n long"


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    found: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang, _ in rows:
        small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            for length in range(1, 6):
                for at in range(len(words) - length + 1):
                    found[lang or "und"][tuple(words[at:at + length])] += 1
    out = []
    for lang, counts in found.items():
        n = sum(c for phrase, c in counts.items() if len(phrase) == 1)
        phrases = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        hidden = {p[i:j] for p, c in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and c >= counts[p[i:j]]}
        scored = []
        for phrase, a in phrases.items():
            if phrase in hidden:
                continue
            score, _, left, right = min((1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k,
                                         counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("part", [1 << 20, 50])
def test_collocations_equal_a_full_count(spark, monkeypatch, part):
    monkeypatch.setattr(byte_words, "PART", part)
    rng = np.random.default_rng(3)
    words = ["the", "The", "New", "york", "straße", "Ünder", "a", "b c", "日本", "x1"]
    texts = ["".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"])
                     for w in rng.choice(words, rng.integers(0, 60))) for _ in range(150)]
    texts += ["the new york times", None, "", " ", "?!", "one " * 3000, "Same text, same text again"] * 3
    rows = [(i, t, [None, "en", "de"][i % 3], 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(collocations.collocations(docs, 3, 40)) == expected(rows, 3, 40)


def test_repeated_chunks_are_stored_once(spark):
    text = " ".join(f"w{i % 97}" for i in range(5000))  # made up for the test
    docs = spark.createDataFrame([(i, text, "en", 0) for i in range(20)], SCHEMA)
    sizes = collocations.chunk_dictionary(docs).agg(F.sum("own"), F.sum(F.col("own") * F.col("copies"))).first()
    assert sizes[0] < 5000 and sizes[1] == 20 * 5000


def test_no_texts_give_no_collocations(spark):
    assert rows_of(collocations.collocations(spark.createDataFrame([], SCHEMA))) == []
