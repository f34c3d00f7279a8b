"""Secrets found by the automaton against plain searches with ``re``. All
credentials here are made up for the test."""

import hashlib
import random
import re
import time

import pytest

from tripsentinel.llm import secret_scan

PLAIN = {
    "assign": re.compile(
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}
PIECES = [
    "password", "passwd", "pass", "SECRET", "Token", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "==", "abcdefgh", "abc",
    "AKIA", "AKI", "A" * 12, "0" * 16, "deadbeef" * 4, ".", "\n", "é", "中", "😀", "\x00",
]


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[1]) >= LEAST[kind]]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_findings_equal_plain_searches(spark):
    draw = random.Random(12)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(1, 14))) for _ in range(20_000)]
    scan = secret_scan.scanner()
    for text in texts:
        assert [s for s in scan.find(text.encode()) if s[0] in PLAIN] == plain_spans(text), repr(text)
    rows = [*enumerate(texts[:300]), (300, None), (301, ""), (302, "token=abcdefgh"), (302, "token=abcdefgh")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, found string")
    got = sorted(secret_scan.secret_digests(docs).collect())
    assert len(got) == len(rows)
    for (doc_id, text), row in zip(rows, got):
        spans = plain_spans(text or "")
        listing = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert row["doc_id"] == doc_id and row["base_sha256"] == hashlib.sha256(listing.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert [s for s in row["spans"].split(",") if s.split(":")[0] in PLAIN] == [s for s in listing.split(",") if s]
    assert secret_scan.secret_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "text, kind, found",
    [
        ("use ghp_" + "a1" * 18 + ", please", "issued", "ghp_" + "a1" * 18),
        ("Bearer eyJhbGciOiJI.eyJzdWIiOiIxMjM0.SflKxw-RJSM", "issued", "eyJhbGciOiJI.eyJzdWIiOiIxMjM0.SflKxw-RJSM"),
        ("é https://bob:pw1@host.org/x", "login", "://bob:pw1@host.org"),
        ("https://host.org:80/a@b", "login", None),
        ("a risk-averse-and-careful-person", "issued", None),
        ("-----BEGIN RSA PRIVATE KEY-----\n" + "MIIB" * 20 + "\n-----END", "private", "-----BEGIN RSA PRIVATE KEY-----\n" + "MIIB" * 20 + "\n"),
    ],
)
def test_further_kinds(text, kind, found):
    spans = [text[s:e] for k, s, e in secret_scan.scanner().find(text.encode()) if k == kind]
    assert spans == ([found] if found else [])


def test_automaton_reads_what_its_patterns_describe():
    patterns = ["a(b|cd)*e{2,}", "[a-c]{1,3}d+", "x?y+"]
    table, ends = secret_scan.transitions(patterns, anywhere=False)
    draw = random.Random(3)
    for _ in range(5000):
        text, state = "".join(draw.choices("abcdexy", k=draw.randint(1, 8))), 0
        for byte in text.encode():
            state = table[state, byte]
        assert ends[state] == tuple(i for i, p in enumerate(patterns) if re.fullmatch(p, text)), text


@pytest.mark.parametrize("text", [b"0" * 2_000_000, b"token = " * 200_000, b"AKIA" * 300_000, b"-----BEGIN " * 100_000, b"://a:b" * 200_000])
def test_time_grows_with_the_length_only(text):
    start = time.perf_counter()
    secret_scan.scanner().find(text)
    assert time.perf_counter() - start < 30
