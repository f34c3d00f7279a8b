"""Secrets in texts, all rules at once, by one deterministic automaton.

The rules' patterns become one automaton by subset construction, which is then
minimised into transition arrays. It reads each byte of a text once and tells
where findings of any rule end. Where one begins is found by reading backwards
from its end with the automaton of the reversed pattern.

So that one pass is enough, a pattern has to end in a repeated set of
characters, and what stands before that set must not hold the beginning of
another finding of the same rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.sources.tables import read_table


class Rule(NamedTuple):
    kind: str
    pattern: str  # ASCII characters, sets, groups, |, ?, *, +, {n,}
    valid: str  # what a whole finding has to match; others are passed over


#: The first three are the base kinds. ``issued`` holds keys and tokens that
#: begin with the mark of their issuer or format, ``login`` a password in a URL
#: and ``private`` the text of a private key.
RULES = (
    Rule(
        "assign",
        r"([Pp][Aa][Ss][Ss]([Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
        r"""["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        r"""[^:=]+[:=] *["']?[A-Za-z0-9+/_.=-]{8,}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", r".{16,}"),
    Rule("hex", r"[0-9a-f]{8,}", r".{32,}"),
    Rule("issued", r"(gh[pousr]_|github_pat_|glpat-|npm_|hf_|sk-|[sr]k_live_|xox[abeprs]-|AIza|SG\.|ASIA|eyJ)[A-Za-z0-9_.-]+", r"(?=.*[0-9]).{20,}"),
    Rule("login", r"://[A-Za-z0-9._%+:!$*-]+@[A-Za-z0-9.-]+", r"://[^:]+:[^:]+@.+"),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n ]+", r"(?s).{60,}"),
)
BASE_KINDS = ("assign", "access", "hex")
KINDS = tuple(rule.kind for rule in RULES)

_TOKEN = re.compile(r"\[(?:\\.|[^\]])+\]|\{(\d+)(,?)(\d*)\}|\\.|.", re.S)


class _Pattern:
    """The places of a pattern that read a byte. Each has the bytes it reads and,
    as bits, the places that may read the next one."""

    def __init__(self) -> None:
        self.reads: list[frozenset[int]] = []
        self.after: list[int] = []

    def parse(self, pattern: str):
        """A pattern as nested tuples: a set of bytes, ("all", ...) in a row,
        ("any", ...) of some, or ("repeat", what, least, most)."""
        tokens = list(_TOKEN.finditer(pattern))[::-1]

        def choice():
            options = [row()]
            while tokens and tokens[-1][0] == "|":
                tokens.pop()
                options.append(row())
            return ("any", *options)

        def row():
            items = []
            while tokens and tokens[-1][0] not in ("|", ")"):
                token = tokens.pop()
                if token[0] == "(":
                    items.append(choice())
                    tokens.pop()
                elif token[0] in ("?", "*", "+"):
                    items.append(("repeat", items.pop(), int(token[0] == "+"), 1 if token[0] == "?" else None))
                elif token[1]:
                    most = int(token[3]) if token[3] else None if token[2] else int(token[1])
                    items.append(("repeat", items.pop(), int(token[1]), most))
                else:
                    one = re.compile(token[0].encode(), re.S)
                    items.append(frozenset(b for b in range(256) if one.fullmatch(bytes([b]))))
            return ("all", *items)

        return choice()

    def add(self, node, backwards: bool = False) -> tuple[int, int, bool]:
        """Places at which ``node`` may begin and end, and whether it may be empty."""
        if isinstance(node, frozenset):
            self.reads.append(node)
            self.after.append(0)
            place = 1 << len(self.reads) - 1
            return place, place, False
        kind, *items = node
        if kind == "any":
            found = [self.add(item, backwards) for item in items]
            return _either(f[0] for f in found), _either(f[1] for f in found), any(f[2] for f in found)
        if kind == "repeat":
            item, least, most = items
            loops = most is None
            copies = max(least, 1) if loops else most
            found = [self.add(item, backwards) for _ in range(copies)]
            if loops:
                self._link(found[-1][1], found[-1][0])
            parts = [(first, last, empty or i >= least) for i, (first, last, empty) in enumerate(found)]
        else:
            parts = [self.add(item, backwards) for item in (reversed(items) if backwards else items)]
        first, last, empty = 0, 0, True
        for begins, ends, optional in parts:
            self._link(last, begins)
            first |= begins if empty else 0
            last = ends | (last if optional else 0)
            empty = empty and optional
        return first, last, empty

    def _link(self, earlier: int, later: int) -> None:
        for place in _bits(earlier):
            self.after[place] |= later


def _either(places: Iterable[int]) -> int:
    found = 0
    for p in places:
        found |= p
    return found


def _bits(places: int) -> list[int]:
    return [i for i in range(places.bit_length()) if places >> i & 1]


def transitions(patterns: Iterable[str], anywhere: bool, backwards: bool = False) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """The minimal automaton of ``patterns``: the next state by state and byte,
    and per state the patterns of which a match ends there. State 0 is the first;
    with ``anywhere``, matches may begin at any byte instead of the first only."""
    places, first, ends = _Pattern(), 0, []
    for pattern in patterns:
        begins, last, _ = places.add(places.parse(pattern), backwards)
        first |= begins
        ends.append(last)
    readers = [_either(1 << p for p, reads in enumerate(places.reads) if byte in reads) for byte in range(256)]
    alike = {places: i for i, places in enumerate(dict.fromkeys(readers))}
    start = 1 << len(places.reads)  # a place of its own, at which nothing has been read
    states, table = {start: 0}, []
    for state in (queue := [start]):
        reached = _either(places.after[p] for p in _bits(state & ~start)) | (first if state & start else 0)
        table.append([])
        for reader in alike:
            following = reached & reader | (start if anywhere else 0)
            if following not in states:
                states[following] = len(queue)
                queue.append(following)
            table[-1].append(states[following])
    found = [tuple(i for i, last in enumerate(ends) if state & last) for state in queue]
    moves = np.array(table)
    # Merge states until those that are left differ in what they find or lead to.
    kinds = {f: i for i, f in enumerate(dict.fromkeys(found))}
    group, n_groups = np.array([kinds[f] for f in found]), 0
    while group.max() + 1 > n_groups:
        n_groups = group.max() + 1
        _, members, group = np.unique(np.column_stack([group, group[moves]]), axis=0, return_index=True, return_inverse=True)
        group = group.ravel()
    rank = np.argsort(np.argsort(members))  # the first state's group comes first
    chosen = np.sort(members)
    return rank[group[moves[chosen]]][:, [alike[r] for r in readers]], [found[i] for i in chosen]


def _linked(table: np.ndarray, found: list[tuple[int, ...]]) -> list:
    """The first state, each state being a list of its 256 next ones, then what
    ends there, then whether it leads nowhere else."""
    states = [[] for _ in found]
    for state, row, ends in zip(states, table.tolist(), found):
        state += [states[i] for i in row]
        state += [ends, not ends and all(following is state for following in state)]
    return states[0]


class Scanner:
    """Finds what any of ``rules`` describes."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.forwards = _linked(*transitions([rule.pattern for rule in rules], anywhere=True))
        self.backwards = [_linked(*transitions([rule.pattern], anywhere=False, backwards=True)) for rule in rules]
        self.valid = [re.compile(rule.valid.encode()) for rule in rules]

    def _ends(self, text: bytes) -> list[tuple[int, int]]:
        """(end, rule) of every unbroken run of bytes at which the rule matches."""
        state, ends, until = self.forwards, [], [0] * len(self.rules)
        for at, byte in enumerate(text, 1):
            state = state[byte]
            if state[256]:
                for rule in state[256]:
                    if until[rule] and until[rule] != at - 1:
                        ends.append((until[rule], rule))
                    until[rule] = at
        return sorted(ends + [(end, rule) for rule, end in enumerate(until) if end])

    def _start(self, text: bytes, rule: int, after: int, end: int) -> int | None:
        """Where the longest match of ``rule`` that ends at ``end`` begins."""
        state, start = self.backwards[rule], None
        for at in range(end - 1, after - 1, -1):
            state = state[text[at]]
            if state[256]:
                start = at
            elif state[257]:
                break
        return start

    def find(self, text: bytes) -> list[tuple[str, int, int]]:
        """Findings as (kind, start, end) in code points of the UTF-8 ``text``,
        end exclusive, by start and then the order of the rules. Findings of one
        rule don't overlap: the leftmost is taken, as long as it goes, and what
        is not valid is passed over as a whole."""
        found, done = [], [0] * len(self.rules)
        for end, rule in self._ends(text):
            start = self._start(text, rule, done[rule], end)
            if start is not None:
                done[rule] = end
                if self.valid[rule].fullmatch(text, start, end):
                    found.append((start, rule, end))
        found.sort()
        if not text.isascii():
            found = _in_code_points(text, found)
        return [(self.rules[rule].kind, start, end) for start, rule, end in found]


def _in_code_points(text: bytes, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    places, read, count = {}, 0, 0
    for place in sorted({p for start, _, end in found for p in (start, end)}):
        count += len(text[read:place].decode())
        places[place], read = count, place
    return [(places[start], rule, places[end]) for start, rule, end in found]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """One scanner for each Python process and set of rules."""
    return Scanner(rules)


def spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Findings of a text column: array of (kind, start, end) as
    ``Scanner.find`` orders them; null and empty texts have none."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        found = (scanner(rules).find(text.as_py() or b"") for text in texts.cast(pa.binary()))
        return pa.array(([{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found), kind)

    return find(text)


def _listing(found: str) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) the number of findings of each base kind, the
    SHA-256 of the listing of base findings, and the listing of all findings as
    ``kind:start:end`` joined by commas.

    Null and empty texts have no findings. Time grows with a text's length, not
    faster. Rows are treated one by one, so repeated rows give repeated results;
    other columns are ignored, and an empty table gives no rows.
    """
    found = docs.select("doc_id", spans(F.col("text")).alias("found"))
    return found.withColumn("base", F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listing("base"), 256).alias("base_sha256"),
        _listing("found").alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every whole text of the table ``documents``."""
    return secret_digests(read_table(spark, tables_dir, "documents"))
