"""The clause grammar of the toxicity score, and both classifiers on odd texts.  All texts are made up for the tests."""

from __future__ import annotations

import pytest

from contrail.llm import line_quality, toxicity

SYMBOLS = toxicity.WordSymbols(frozenset(), frozenset())


def weight(text: str) -> float:
    return SYMBOLS.features(text)[0]


@pytest.mark.parametrize("text", ["I will kill you", "they want to hurt him.", "Ich werde dich töten", "je vais te frapper"])
def test_a_threat_counts_with_its_victim_on_either_side(text):
    assert weight(text) > 0


@pytest.mark.parametrize("text", [
    "kill the process", "I will kill it", "you should kill the process", "shoot. You know", "destroy the old build for him"])
def test_a_verb_of_violence_without_a_victim_weighs_nothing(text):
    assert weight(text) == 0


def test_negated_and_reported_matches_weigh_less_and_aimed_ones_more():
    assert weight("I will not kill you") < weight("I will kill you")
    assert weight("he said: I will kill you") < weight("I think I will kill you")
    assert weight("the idiot") < weight("you idiot")
    assert weight("he said you are no idiot") < weight("he said you are an idiot")


def test_a_composed_automaton_equals_its_parts_run_one_after_another():
    parts = [toxicity.threaten(2, 1), toxicity.mark("d", toxicity.AIMED, 2), toxicity.mark("n", toxicity.NEGATED, 1)]
    table = toxicity.compose(*parts)
    together, apart = 0, [0] * len(parts)
    for symbol in "dtoidnithvottdnhdrit" * 3:
        together, got = table[together, symbol]
        for i, part in enumerate(parts):
            apart[i], symbol = part(apart[i], symbol)
        expected = toxicity.WEIGHTS.get(symbol[0], 0.0)
        for sign in symbol[1:]:
            expected *= toxicity.FACTORS[sign]
        assert got == pytest.approx(expected)


@pytest.mark.parametrize("model", [toxicity, line_quality])
def test_odd_texts_have_scores(spark, model):
    learn = [("you idiot, what a pathetic loser", 1, 0), ("The river rises in spring. Its banks are steep.", 0, 1)] * 8
    known = spark.createDataFrame([(i, *row) for i, row in enumerate(learn)], "doc_id long, text string, toxic int, quality int")
    fitted = model.fit(known.select("doc_id", "text"), known.drop("text"))
    texts = [None, "", " \n\n ", "a" * 200_000, "word " * 100_000, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score int, label string")
    rows = docs.select("*", model.score("text", fitted).alias("likely")).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and all(0 <= r["likely"] <= 1 and r["score"] == 5 for r in rows)
    assert rows[0]["likely"] == rows[1]["likely"] and rows[5]["likely"] == rows[6]["likely"]
    assert docs.limit(0).select(model.score("text", fitted)).count() == 0
