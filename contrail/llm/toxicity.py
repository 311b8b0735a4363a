"""Toxicity of documents, from a weighted finite-state grammar over clauses.

Each word becomes a symbol: insult, hint, threat, target, victim, negation, report or other.  Small
transducers read the symbols one after another, each what the one before it passes on.  The first
keeps a threat only if somebody is threatened; the next ones mark matches that aim at somebody, are
negated, or are reported speech.  Composed, they are one automaton that reads a clause once and gives
its matches weights.  A document's score comes from its clauses' weights.

Which stems insult is learned from labelled documents: stems that many toxic documents share and
others lack.  A short list of common insults stands in where labels are few.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log1p, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.labelled import SAMPLE_PER_LABEL, fit_logistic, predict, sample

# Common insults, in English, German, French and Spanish.
INSULTS = """idiot idiots idiotic moron morons stupid loser losers scum trash pathetic worthless disgusting
    dumm idiotisch trottel abschaum wertlos imbécile crétin minable ordure estúpido imbécil inútil basura""".split()
# Verbs of violence.
THREATS = """kill hurt destroy strangle stab shoot töten umbringen verprügeln tuer frapper étrangler
    matar golpear destruir""".split()
# Words that address or point at people.
TARGETS = """you your yours he she they them him her du dich dir ihr euch sie er tu toi vous il elle ils elles
    tú usted ustedes él ella ellos ellas""".split()
# Pronouns that can only be acted upon, and may stand before the verb.
VICTIMS = "dich euch te vous".split()
NEGATIONS = "not no never don't isn't nicht kein keine nie pas jamais aucun nunca ningún".split()
# Verbs that report what somebody else says.
REPORTS = "said says wrote claimed called sagte schrieb nannte dit écrit disait dijo escribió llamó".split()

# A hint is a word that toxic documents use more often than others, but not alone.
INSULT, HINT, THREAT, TARGET, VICTIM, NEGATION, REPORT, OTHER = SYMBOLS = "ihtdvnro"
EDGES = ".,;:!?\"'()[]{}|*#&%$-_"
CLAUSE_ENDS = ".;!?"  # a colon introduces speech, so it ends nothing
STEM_LENGTHS = range(3, 11)
INSULT_COST, HINT_COST = 100.0, 2.0

# What a match weighs, and what each mark multiplies its weight by.
WEIGHTS = {INSULT: 1.0, HINT: 0.4, THREAT: 1.0}
AIMED, NEGATED, REPORTED = ">-'"
FACTORS = {AIMED: 1.5, NEGATED: 0.6, REPORTED: 0.6}

# A transducer takes (state, symbol) to (next state, symbol passed on); states begin at 0.
Transducer = Callable[[int, str], tuple[int, str]]


def threaten(before: int, after: int) -> Transducer:
    """Passes a threat on only with its victim: up to ``before`` words ahead of the verb, or ``after`` behind it."""

    def step(state: int, symbol: str) -> tuple[int, str]:
        # Above 0: words in which a verb still finds the victim; below 0: words in which a verb still waits for one.
        if symbol == THREAT:
            return (0, THREAT) if state > 0 else (-after, OTHER)
        if symbol in (TARGET, VICTIM) and state < 0:
            return 0, THREAT
        if symbol == VICTIM:
            return before, symbol
        return state - (state > 0) + (state < 0), symbol

    return step


def mark(triggers: str, sign: str, reach: int) -> Transducer:
    """After any of ``triggers``, adds ``sign`` to the matches among the next ``reach`` words."""

    def step(left: int, symbol: str) -> tuple[int, str]:
        marked = symbol + sign if left and symbol[0] in WEIGHTS else symbol
        return reach if symbol[0] in triggers else max(0, left - 1), marked

    return step


def compose(*parts: Transducer) -> dict[tuple[int, str], tuple[int, float]]:
    """One automaton for the whole chain: (state, symbol) to (next state, weight of what comes out)."""
    numbers = {(0,) * len(parts): 0}
    waiting, table = list(numbers), {}
    while waiting:
        states = waiting.pop()
        for symbol in SYMBOLS:
            out, after = symbol, []
            for part, state in zip(parts, states):
                state, out = part(state, out)
                after.append(state)
            if tuple(after) not in numbers:
                numbers[tuple(after)] = len(numbers)
                waiting.append(tuple(after))
            weight = WEIGHTS.get(out[0], 0.0) * prod(FACTORS[sign] for sign in out[1:])
            table[numbers[states], symbol] = numbers[tuple(after)], weight
    return table


GRAMMAR = compose(
    threaten(before=3, after=2),
    mark(TARGET + VICTIM, AIMED, 6),
    mark(NEGATION, NEGATED, 3),
    mark(REPORT, REPORTED, 8),
)


@dataclass(frozen=True)
class Model:
    insults: frozenset[str]
    hints: frozenset[str]
    weights: tuple[float, ...]


class WordSymbols(dict):
    """Raw word to its symbol, followed by a full stop if the word ends a clause."""

    def __init__(self, insults: frozenset[str], hints: frozenset[str]):
        super().__init__()
        self._stems = dict.fromkeys(hints, HINT) | dict.fromkeys(insults, INSULT)
        self._lengths = sorted({len(s) for s in self._stems}, reverse=True)
        self._words = dict.fromkeys(THREATS, THREAT) | dict.fromkeys(TARGETS, TARGET) | dict.fromkeys(
            VICTIMS, VICTIM) | dict.fromkeys(NEGATIONS, NEGATION) | dict.fromkeys(REPORTS, REPORT) | dict.fromkeys(INSULTS, INSULT)

    def __missing__(self, raw: str) -> str:
        word = raw.strip(EDGES).lower()
        symbol = self._words.get(word, OTHER)
        if symbol == OTHER:
            symbol = next((self._stems[word[:n]] for n in self._lengths if word[:n] in self._stems), OTHER)
        symbol += "." if raw[-1] in CLAUSE_ENDS else ""
        if len(self) >= 200_000:
            self.clear()
        self[raw] = symbol
        return symbol

    def features(self, text: str) -> tuple[float, float, float]:
        """The weight of all matched clauses, of the heaviest, and of all for each hundred words (log scale)."""
        symbols = "".join(map(self.__getitem__, text.split()))
        if INSULT not in symbols and HINT not in symbols and THREAT not in symbols:
            return 0.0, 0.0, 0.0
        total = most = 0.0
        for clause in symbols.split("."):
            if INSULT in clause or HINT in clause or THREAT in clause:
                state, weight = 0, 0.0
                for s in clause:
                    state, w = GRAMMAR[state, s]
                    weight += w
                total, most = total + weight, max(most, weight)
        return log1p(total), log1p(most), log1p(100 * total / (50 + len(symbols)))


def learn_stems(texts: list[str], toxic: np.ndarray) -> tuple[frozenset[str], frozenset[str]]:
    """Stems of insults and of hints: what toxic documents share and others rarely have.

    The widest spread stem comes first, then the one that covers most of the documents left.
    """

    def stems(text: str) -> set[str]:
        words = {w.strip(EDGES).lower() for w in text.split()}
        return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}

    bad = [t for t, y in zip(texts, toxic) if y]
    least = max(2, len(bad) // 100)
    spread: Counter[str] = Counter()
    for text in bad:
        spread.update(stems(text))
    spread = Counter({s: n for s, n in spread.items() if n >= least})
    strays: Counter[str] = Counter()
    for text, y in zip(texts, toxic):
        if not y:
            strays.update(stems(text) & spread.keys())
    even = len(bad) / (len(texts) - len(bad))  # as if there were as many others as toxic documents
    strays = Counter({s: n * even for s, n in strays.items()})
    known = [stems(text) & spread.keys() for text in bad]

    def cover(cost: float) -> frozenset[str]:
        """``cost``: toxic documents that must have a stem for each other document that has it."""
        nonlocal known
        fit = {s for s, n in spread.items() if n >= cost * strays[s]}
        left, chosen = [own & fit for own in known], set()
        while True:
            gain: Counter[str] = Counter(s for own in left for s in own)
            best = max(gain, key=lambda s: (gain[s] - cost * strays[s], spread[s], len(s), s), default=None)
            if best is None or gain[best] - cost * strays[best] < least:
                break
            chosen.add(best)
            left = [own if best not in own else set() for own in left]
        known = [own for own in known if not own & chosen]
        return frozenset(chosen)

    return cover(INSULT_COST), cover(HINT_COST)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, id_column: str = "doc_id",
        text_column: str = "text") -> Model:
    """Learn from at most ``per_label`` toxic and as many other documents of ``labels`` (id, toxic)."""
    return fit_texts(*sample(docs, labels, "toxic", per_label, id_column, text_column))


def fit_texts(texts: list[str], toxic: np.ndarray) -> Model:
    if not 0 < toxic.sum() < len(toxic):
        return Model(frozenset(), frozenset(), (4.0, 2.0, 0.0, -4.0))  # nothing to learn from: any insult tells
    insults, hints = learn_stems(texts, toxic)
    symbols = WordSymbols(insults, hints)
    x = np.array([symbols.features(t) for t in texts])
    return Model(insults, hints, tuple(fit_logistic(x, toxic)))


def score(text: Column | str, model: Model) -> Column:
    """A score of 0 to 1 for each text; higher: more likely toxic.

    A null or empty text scores as a text without any match.
    """

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        symbols, weights = WordSymbols(model.insults, model.hints), np.array(model.weights)
        for batch in texts:
            x = np.array([symbols.features(t or "") for t in batch.to_pylist()]).reshape(-1, 3)
            yield pa.array(predict(x, weights))

    return scores(text)
