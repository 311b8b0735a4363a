"""Find credentials with one automaton for all rules.

The rules' patterns become one nondeterministic automaton.  Subset construction makes it
deterministic, and merging equivalent states makes it small.  Its transition array then reads every
byte of a text once for all rules together.  Where a rule's match is complete, the same array
construction, run backwards and forwards from there, gives the match's first and last byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` knows literals, [classes], (alternatives|...), ?, *, + and {n}.

    A match counts if what follows the last "=", ":" and quotes (``value``) or all of it has
    ``least`` characters or more; shorter matches are passed over whole.
    """

    kind: str
    pattern: str
    any_case: bool = False
    least: int = 0
    value: str = ""


WORD_CHARACTERS = "[A-Za-z0-9+/_.=-]"

# In the order in which spans that begin together are listed.
RULES = (
    Rule("assign", "(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?" + WORD_CHARACTERS + "+",
         any_case=True, least=12, value=WORD_CHARACTERS),
    Rule("access", "AKIA[A-Z0-9]+", least=18),
    Rule("hex", "[0-9a-f]{16}[0-9a-f]*"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("hub_token", "gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", least=15),
)


class _Graph:
    """A nondeterministic automaton, built from a pattern piece by piece."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.steps: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.steps.append([])
        return len(self.free) - 1

    def add(self, pattern: str, any_case: bool) -> tuple[int, int]:
        """First and last state of the pattern."""
        self._left, self._any_case = list(pattern), any_case
        return self._alternatives()

    def _alternatives(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            a, b = self._sequence()
            self.free[first].append(a)
            self.free[b].append(last)
            if not self._left or self._left.pop(0) == ")":
                return first, last

    def _sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self._left and self._left[0] not in "|)":
            rest = list(self._left)
            a, b = self._atom()
            sign = self._left.pop(0) if self._left and self._left[0] in "?*+{" else ""
            if sign == "{":
                count = int("".join(iter(lambda: self._left.pop(0), "}")))
                after = list(self._left)
                for _ in range(count - 1):
                    self._left = list(rest)
                    c, d = self._atom()
                    self.free[b].append(c)
                    b = d
                self._left = after
            if sign and sign in "*+":
                self.free[b].append(a)
            if sign and sign in "?*":
                skip = self.state()
                self.free[b].append(skip)
                self.free[a].append(skip)
                b = skip
            self.free[last].append(a)
            last = b
        return first, last

    def _atom(self) -> tuple[int, int]:
        c = self._left.pop(0)
        if c == "(":
            return self._alternatives()
        first, last = self.state(), self.state()
        if c == "[":
            inside = "".join(iter(lambda: self._left.pop(0), "]"))
        self.steps[first].append((members(inside if c == "[" else c, self._any_case), last))
        return first, last

    def closed(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def members(inside: str, any_case: bool = False) -> frozenset[int]:
    """The bytes of a character class such as ``A-Z0-9_``."""
    out, at = set(), 0
    while at < len(inside):
        ranged = inside[at + 1:at + 2] == "-" and at + 2 < len(inside)
        out |= set(range(ord(inside[at]), ord(inside[at + 2 if ranged else at]) + 1))
        at += 3 if ranged else 1
    if any_case:
        out |= {ord(f(chr(b))) for b in out for f in (str.lower, str.upper)}
    return frozenset(out)


@dataclass
class Automaton:
    """``table[state + byte]`` is the next state, a multiple of 256; from ``accepting`` on, states accept."""

    table: list[int]
    start: int
    accepting: int
    found: dict[int, tuple[int, ...]]


def compile_rules(patterns: list[tuple[str, bool]], anywhere: bool, backwards: bool = False) -> Automaton:
    """One minimal deterministic automaton for all patterns; ``anywhere`` lets matches begin at any byte."""
    graph = _Graph()
    ends = [graph.add(*p) for p in patterns]
    if backwards:
        turned = _Graph()
        for _ in graph.free:
            turned.state()
        for s, (free, steps) in enumerate(zip(graph.free, graph.steps)):
            for to in free:
                turned.free[to].append(s)
            for accepted, to in steps:
                turned.steps[to].append((accepted, s))
        graph, ends = turned, [(b, a) for a, b in ends]
    first = graph.closed({a for a, _ in ends})
    number, rows, todo = {first: 0}, [], [first]
    for states in todo:
        to: dict[int, set[int]] = {}
        for s in states:
            for accepted, target in graph.steps[s]:
                for byte in accepted:
                    to.setdefault(byte, set()).add(target)
        row, sets = [], {}
        for byte in range(256):
            targets = frozenset(to.get(byte, ()))
            if targets not in sets:
                sets[targets] = graph.closed(set(targets)) | (first if anywhere else frozenset())
            following = sets[targets]
            if following not in number:
                number[following] = len(todo)
                todo.append(following)
            row.append(number[following])
        rows.append(row)
    kinds = [tuple(k for k, (_, b) in enumerate(ends) if b in states) for states in todo]
    # States stay apart only if they accept differently or lead to states that stay apart.
    group = [sorted(set(kinds)).index(k) for k in kinds]
    while True:
        keys = [(group[s], *(group[t] for t in row)) for s, row in enumerate(rows)]
        names = {k: i for i, k in enumerate(dict.fromkeys(keys))}
        if len(names) == len(set(group)):
            break
        group = [names[k] for k in keys]
    one = {g: s for s, g in enumerate(group)}
    order = sorted(one, key=lambda g: kinds[one[g]] != ())
    place = {g: i * 256 for i, g in enumerate(order)}
    found = {place[g]: kinds[one[g]] for g in order if kinds[one[g]]}
    return Automaton([place[group[t]] for g in order for t in rows[one[g]]], place[group[0]],
                     min(found, default=len(order) * 256), found)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        patterns = [(r.pattern, r.any_case) for r in rules]
        self._all = compile_rules(patterns, anywhere=True)
        self._ahead = [compile_rules([p], anywhere=False) for p in patterns]
        self._each = [compile_rules([p], anywhere=True) for p in patterns]
        self._back = [compile_rules([p], anywhere=False, backwards=True) for p in patterns]
        self._value = [members(r.value[1:-1]) for r in rules]

    @staticmethod
    def _furthest(own: Automaton, data: bytes, at: int, step: int, stop: int) -> int | None:
        """The furthest place at which the automaton accepts, going from ``at`` to ``stop``."""
        state, last, dead = own.start, None, None
        while at != stop:
            state = own.table[state + data[at if step > 0 else at - 1]]
            at += step
            if state >= own.accepting:
                last = at
            elif state == dead:
                break
            elif own.table[state:state + 256].count(state) == 256:
                dead = state
                break
        return last

    @staticmethod
    def _next(own: Automaton, data: bytes, at: int) -> int:
        """Where the first match that begins at ``at`` or later can end; so no byte is read time and again."""
        state = own.start
        while at < len(data) and state < own.accepting:
            state = own.table[state + data[at]]
            at += 1
        return at if state >= own.accepting else len(data) + 1

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start and then in the order of the rules."""
        data = text.encode("utf-8", "replace")
        table, state, accepting, found = self._all.table, self._all.start, self._all.accepting, self._all.found
        passed, waiting, out, at = [0] * len(self.rules), [0] * len(self.rules), [], 0
        for byte in data:
            state = table[state + byte]
            at += 1
            if state >= accepting:
                for k in found[state]:
                    if at <= passed[k] or at < waiting[k]:
                        continue
                    start = self._furthest(self._back[k], data, at, -1, passed[k])
                    if start is None:  # it would begin within the rule's last match
                        waiting[k] = self._next(self._each[k], data, passed[k])
                        continue
                    end = passed[k] = self._furthest(self._ahead[k], data, start, 1, len(data))
                    if self._long_enough(k, data[start:end]):
                        out.append((start, k, end))
        out.sort()
        points, before, spans = 0, 0, []
        for start, k, end in out:
            points += len(data[before:start].decode("utf-8", "replace"))
            before = start
            spans.append((self.rules[k].kind, points, points + end - start))  # matches are ASCII
        return spans

    def _long_enough(self, k: int, match: bytes) -> bool:
        rule = self.rules[k]
        if not rule.value:
            return len(match) >= rule.least
        # The value begins after the first sign of assignment, blanks and one quote.
        at = min(i for i in (match.find(b"="), match.find(b":")) if i >= 0) + 1
        while match[at:at + 1] == b" ":
            at += 1
        at += match[at:at + 1] in (b'"', b"'")
        return len(match) - at >= rule.least


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """``id_column`` and ``secrets``, an array of (kind, start, end), for every row.

    Offsets are code points, the end exclusive.  A null or empty text has an empty array.
    """
    source = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    kind = source.schema[0].dataType.simpleString()
    item = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in rows:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(text)]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, item)], names=[id_column, "secrets"])

    return source.mapInArrow(batches, f"`{id_column}` {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>")
