"""Secrets in text, found by one automaton for all rules.

The rules' regexes become one deterministic automaton over UTF-8 bytes: subset construction, then
minimisation. One pass over a text's bytes finds where matches of every rule end; walking the rule
backwards from there finds where each began. Matches are leftmost, longest and do not overlap within a rule.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.tables import map_batches, read_table, slices


@dataclass(frozen=True)
class Rule:
    """``least``: matches whose ``group`` is shorter are dropped, and their text is not searched again.

    ``rest`` is an ordinary regex for what belongs to the secret right after a match, if anything does.
    """

    kind: str
    regex: str
    group: int = 0
    least: int = 0
    rest: str = ""


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
BETWEEN = r"(?:\\[nrt]|[^A-Za-z0-9+/=\x80-\xff-])"
#: A key reaches to its END line, however its lines are quoted, escaped or indented. Where that line is missing, the key
#: is its RFC 1421 headers and the long runs of base64, with a last short one if nothing follows it on its line.
KEY_BODY = (
    r"(?:[^-]|-(?!----))*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{BETWEEN}*+(?:Proc-Type: ?4,ENCRYPTED|DEK-Info: ?[A-Z0-9-]+,[0-9A-Fa-f]+))*+"
    rf"(?:(?:{BETWEEN}*+[A-Za-z0-9+/=]{{16,}}+)++(?:{BETWEEN}++[A-Za-z0-9+/=]++(?=[\x20\t\"',;]*(?:[\r\n\\]|\Z)))?)?"
)
RULES = BASE_RULES + (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{20,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN (RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----", rest=KEY_BODY),
)
END = 256  # the symbol after the last byte; no rule takes it


class Nfa:
    """States of one regex. ``moves``: byte set and next state; ``free``: next states without a byte."""

    def __init__(self, regex: str) -> None:
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []
        self.start = self._state()
        self.accept = self._sequence(_parser.parse(regex.encode()), self.start, False)

    def _state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def _sequence(self, parts, at: int, any_case: bool) -> int:
        for kind, value in parts:
            at = self._part(kind, value, at, any_case)
        return at

    def _part(self, kind, value, at: int, any_case: bool) -> int:
        if kind is op.SUBPATTERN:
            return self._sequence(value[3], at, any_case or bool(value[1] & re.IGNORECASE))
        end = self._state()
        if kind is op.BRANCH:
            for way in value[1]:
                self.free[self._sequence(way, at, any_case)].append(end)
        elif kind is op.MAX_REPEAT:
            least, most, parts = value
            for _ in range(least):
                at = self._sequence(parts, at, any_case)
            self.free[at].append(end)
            if most is op.MAXREPEAT:
                self.free[self._sequence(parts, end, any_case)].append(end)
            else:
                for _ in range(most - least):
                    at = self._sequence(parts, at, any_case)
                    self.free[at].append(end)
        else:
            self.moves[at].append((self._bytes(kind, value, any_case), end))
        return end

    def _bytes(self, kind, value, any_case: bool) -> frozenset:
        if kind is op.LITERAL:
            found = {value}
        elif kind is op.IN and value[0][0] is not op.NEGATE:
            found = {b for k, v in value for b in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))}
        else:
            raise ValueError(f"rules take literals, sets, groups, choices and greedy repeats, not {kind}")
        return frozenset(found | {ord(chr(b).swapcase()) for b in found if any_case and b < 128})

    def closed(self, states) -> frozenset:
        seen, left = set(states), list(states)
        while left:
            for s in self.free[left.pop()]:
                if s not in seen:
                    seen.add(s)
                    left.append(s)
        return frozenset(seen)

    def after(self, states: frozenset, byte: int) -> frozenset:
        return self.closed({t for s in states for took, t in self.moves[s] if byte in took})

    def reversed(self) -> Nfa:
        back = object.__new__(Nfa)
        back.moves, back.free = [[] for _ in self.moves], [[] for _ in self.moves]
        back.start, back.accept = self.accept, self.start
        for s, moves in enumerate(self.moves):
            for took, t in moves:
                back.moves[t].append((took, s))
            for t in self.free[s]:
                back.free[t].append(s)
        return back


def _search_step(nfa: Nfa, threads: tuple, byte: int) -> tuple[tuple, bool]:
    """One byte of a leftmost search. ``threads``: the states of each possible start, earliest first."""
    fresh = nfa.closed({nfa.start})
    matching = bool(threads) and nfa.accept in threads[0]
    moved, seen = [], frozenset()
    for states in threads if matching else (*threads, fresh):
        if left := nfa.after(states, byte) - seen:
            moved.append(left)
            seen |= left
    if matching and not moved:
        begun = nfa.after(fresh, byte)
        return ((begun,) if begun else ()), True
    if matching and nfa.accept not in moved[0] or any(nfa.accept in x for x in moved[1:]):
        raise ValueError("a rule's match must run on until it ends, and not end inside a longer, earlier one")
    return (tuple(moved[:1]) if moved and nfa.accept in moved[0] else tuple(moved)), False


@dataclass(frozen=True)
class Automaton:
    """``following[state, class]`` is the next state, ``ended`` the set of rules (as bits) that ended there."""

    classes: np.ndarray
    following: np.ndarray
    ended: np.ndarray


@lru_cache(maxsize=8)
def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """All rules as one minimal automaton."""
    nfas = [Nfa(r.regex) for r in rules]
    sets = sorted({took for n in nfas for moves in n.moves for took, _ in moves}, key=sorted)
    kinds: dict[tuple, int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(END + 1)], np.int32)
    samples = [int(np.argmax(classes == k)) for k in range(len(kinds))]
    single = [_search_table(nfa, samples) for nfa in nfas]
    # A state of all rules together is one number, made of each rule's own state.
    scale = np.cumprod([1, *(len(to) for to, _ in single)])[:-1]
    if float(np.prod([len(to) for to, _ in single], dtype=float)) >= 2**62:
        raise ValueError("too many rules for one automaton")
    known = new = np.zeros(1, np.int64)
    while len(new):
        found = np.unique(sum(to[new // m % len(to)].astype(np.int64) * m for m, (to, _) in zip(scale, single)))
        new = np.setdiff1d(found, known, assume_unique=True)
        known = np.union1d(known, new)
    own = [known // m % len(to) for m, (to, _) in zip(scale, single)]
    following = np.searchsorted(known, sum(to[s].astype(np.int64) * m for m, s, (to, _) in zip(scale, own, single)))
    ended = sum(out[s].astype(np.int64) << r for r, (s, (_, out)) in enumerate(zip(own, single)))
    return _minimal(classes, following, ended)


def _search_table(nfa: Nfa, samples: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Subset construction for one rule: per state and byte class the next state, and whether a match ended."""
    numbers, order, following, ended = {(): 0}, [()], [], []
    for threads in order:  # grows as states are found
        steps = [_search_step(nfa, threads, byte) for byte in samples]
        for to, _ in steps:
            if to not in numbers:
                numbers[to] = len(order)
                order.append(to)
        following.append([numbers[to] for to, _ in steps])
        ended.append([end for _, end in steps])
    return np.array(following), np.array(ended)


def _minimal(classes: np.ndarray, following: np.ndarray, ended: np.ndarray) -> Automaton:
    """States that no text tells apart become one."""
    odd = np.random.default_rng(1).integers(1, 2**63, following.shape[1] + 1, np.int64) | 1
    # Rows are compared by a 64-bit sum of products, which wraps around.
    block, count = np.unique((ended * odd[1:]).sum(axis=1), return_inverse=True)[1], 0
    while block.max() + 1 > count:
        count = block.max() + 1
        block = np.unique(block * odd[0] + (block[following] * odd[1:]).sum(axis=1), return_inverse=True)[1]
    _, first = np.unique(block, return_index=True)
    moved = np.concatenate([[block[0]], np.delete(np.arange(count), block[0])])  # the start comes first
    new = np.argsort(moved)
    return Automaton(classes, new[block[following[first[moved]]]].astype(np.int32), ended[first[moved]].astype(np.int32))


class Scanner:
    """Runs an automaton over texts.

    Each state is a list that holds the next state's list for every byte. Where matches end, the next list is an
    empty one: the byte after it fails to look anything up, so the loop itself has nothing to check.
    """

    def __init__(self, rules: tuple[Rule, ...], automaton: Automaton) -> None:
        self.rules = rules
        self.back = [Nfa(r.regex).reversed() for r in rules]
        self.exact = [re.compile(r.regex.encode()) for r in rules]
        self.rest = [re.compile(r.rest.encode()) if r.rest else None for r in rules]
        self.steps: list[dict] = [{} for _ in rules]
        rows = [[] for _ in automaton.following]
        self.start, self.stops = rows[0], {}
        stops: dict[tuple[int, int], list] = {}
        for row, following, ended in zip(rows, automaton.following[:, automaton.classes].tolist(), automaton.ended[:, automaton.classes].tolist()):
            for to, bits in zip(following, ended):
                if bits and (to, bits) not in stops:
                    stops[to, bits] = stop = []
                    self.stops[id(stop)] = (rows[to], [r for r in range(len(rules)) if bits >> r & 1], stop)
                row.append(stops[to, bits] if bits else rows[to])

    def ends(self, data: bytes):
        """(rule, end) of every match, in order of its end."""
        row, left = self.start, iter(data)
        while True:
            try:
                for byte in left:
                    row = row[byte]
                break
            except IndexError:
                taken = len(data) - left.__length_hint__()
                row, rules, _ = self.stops[id(row)]
                yield from ((r, taken - 2) for r in rules)
                row = row[data[taken - 1]]
        for at in (len(data) - 1, len(data)):
            if id(row) in self.stops:
                row, rules, _ = self.stops[id(row)]
                yield from ((r, at) for r in rules)
            if at < len(data):
                row = row[END]

    def begin(self, rule: int, data: bytes, end: int, floor: int) -> int:
        """The earliest start, not before ``floor``, of a match that ends at ``end``."""
        back, steps = self.back[rule], self.steps[rule]
        states, found = back.closed({back.start}), end
        for at in range(end - 1, floor - 1, -1):
            key = (states, data[at])
            if key not in steps:
                steps[key] = back.after(*key)
            if not (states := steps[key]):
                break
            if back.accept in states:
                found = at
        return found

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, rule, end) in code points, sorted."""
        data = (text or "").encode("utf-8", "surrogatepass")
        found, floors = [], [0] * len(self.rules)
        for rule, end in self.ends(data):
            start = self.begin(rule, data, end, floors[rule])
            floors[rule] = end
            least = self.rules[rule].least
            if not least or len(self.exact[rule].fullmatch(data, start, end)[self.rules[rule].group]) >= least:
                more = self.rest[rule] and self.rest[rule].match(data, end)
                found.append((start, rule, more.end() if more else end))
        if found and len(data) != len(text):
            points = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            place = lambda at: int(points[at - 1]) if at else 0
            found = [(place(s), r, place(e)) for s, r, e in found]
        return sorted(found)


@lru_cache(maxsize=2)
def _scanner(rules: tuple[Rule, ...], classes: bytes, following: bytes, ended: bytes, width: int) -> Scanner:
    table = lambda data: np.frombuffer(data, np.int32).reshape(-1, width)
    return Scanner(rules, Automaton(np.frombuffer(classes, np.int32), table(following), table(ended)))


def _shipped(rules: tuple[Rule, ...]) -> tuple:
    a = compile_rules(rules)
    return rules, a.classes.tobytes(), a.following.tobytes(), a.ended.tobytes(), a.following.shape[1]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: int = len(BASE_RULES)) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): matches of the first ``base`` rules, their digest, and all spans.

    A span is kind:start:end in code points. Null and empty texts have none. Rows stand alone, so repeated
    rows and repeated ids give repeated results.
    """
    shipped = _shipped(rules)
    counts = [f"n_{r.kind}" for r in rules[:base]]

    def scan(batches):
        scanner = _scanner(*shipped)
        for batch in batches:
            found = [scanner.spans(text) for text in batch.column("text").to_pylist()]
            listed = lambda spans: ",".join(f"{rules[r].kind}:{s}:{e}" for s, r, e in spans)
            columns = [batch.column("doc_id")]
            columns += [pa.array([sum(r == k for _, r, _ in spans) for spans in found], pa.int64()) for k in range(base)]
            columns.append(pa.array([hashlib.sha256(listed(x for x in spans if x[1] < base).encode()).hexdigest() for spans in found], pa.string()))
            columns.append(pa.array([listed(spans) for spans in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *counts, "base_sha256", "spans"])

    fields = ", ".join(f"{c} bigint" for c in counts)
    kind = dict(docs.dtypes)["doc_id"]
    return map_batches(docs.select("doc_id", "text"), scan, f"doc_id {kind}, {fields}, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in square brackets; null stays null."""
    shipped = _shipped(rules)

    def masked(scanner: Scanner, text: str | None) -> str | None:
        parts, at = [], 0
        for start, rule, end in scanner.spans(text):
            if start >= at:
                parts += [text[at:start], f"[{rules[rule].kind}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def scan(batches):
        scanner = _scanner(*shipped)
        for batch in (part for whole in batches for part in slices(whole, 500)):
            yield pa.RecordBatch.from_arrays([pa.array([masked(scanner, t) for t in batch.column(0).to_pylist()], pa.string()), batch.column(1)], ["text", "doc"])

    whole = docs.select("text", F.struct("*").alias("doc"))
    kind = whole.schema["doc"].dataType.simpleString()
    return map_batches(whole, scan, f"text string, doc {kind}").select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, sf_dir, "documents"))
