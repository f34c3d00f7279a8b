"""Personal data by anchor expansion.

One Aho-Corasick pass finds the few characters that every finding contains:
at-signs, schemes, plus signs, digits, and the ``=`` or ``:`` after a name such as ``password``. From
each of these anchors a small parser expands to the finding's borders and
validates it, so text without anchors costs no more than that pass.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.sources.tables import read_table

#: Kinds of findings in their order in listings. The first four are the base
#: kinds, each fixed by one pattern; ``account`` holds bank accounts, access
#: keys, and the credentials and user names after their name or in a URL.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
# Countries by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = re.compile(
    r"(?:[\s.-]*(?i:number|no|nr)\b)?[\s:=.\"'-]*((?:%s))(?![A-Za-z0-9])"
    % "|".join(
        rf"(?:{'|'.join(names.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, names in _IBAN_COUNTRIES.items()
    )
)
# What names a credential or a user, at the end of what stands before "=" or ":".
# Names that are also common words, in groups "word" and "user", need a value that doesn't look like one.
_NAME = re.compile(
    r"""(?:(?P<secret>passwor[dt]|passwd|passphrase|passcode|pwd|kennwort|mot\ de\ passe|contrase\u00f1a
    |(?:api|access|secret|private|auth|account|encryption|signing)[\ _-]?key|(?:access|auth|api|bearer|refresh|session)[\ _-]?token
    |client[\ _-]?secret)|(?P<word>token|secret|(?<![a-z])(?:key|pass|credentials?))
    |(?P<user>user[\ _-]?(?:name|id)|benutzername|(?:account|login)[\ _-]?(?:name|id|number|no)|(?<![a-z])(?:user|login|account)))
    ["'`\])]*[\ \t]*\Z""",
    re.I | re.X,
)
_NAME_LENGTH = 40
_VALUE = re.compile(r"""[=>]*[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|["'`]?([^\s"'`&;,]+))""")
_PLAIN_WORD = re.compile(r"[^\W\d_]+[.!?)]*|.*[(\[].*")
_ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")

_CUES = {
    "@": "email", "+": "phone", "://": "login", "IBAN": "iban", "Iban": "iban", "iban": "iban", "=": "named", ":": "named", "AKIA": "key",
    **dict.fromkeys("0123456789", "digit"),
}


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue, kind in _CUES.items():
        found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


_ANCHORS = _anchors()


def _at_most_255(number: str) -> bool:
    digits = number.lstrip("0") or "0"
    return len(digits) <= 3 and int(digits) <= 255


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_iban(account: str) -> bool:
    """The check sum of international bank account numbers."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _named_value(text: str, at: int) -> tuple[int, int] | None:
    """Where the credential or user name stands whose name ends before the sign at ``at``."""
    name = _NAME.search(text[max(0, at - _NAME_LENGTH) : at])
    value = name and _VALUE.match(text, at + 1)
    if not value:
        return None
    found, quoted = value[value.lastindex], value.lastindex < 3
    plain = _PLAIN_WORD.fullmatch(found)
    if name["secret"]:
        valid = len(found) >= (8 if plain else 4)
    elif name["word"]:
        valid = len(found) >= 8 and (quoted or (not plain and any(map(str.isdigit, found))))
    else:
        valid = len(found) >= 3 and " " not in found and (quoted or not plain or len(name["user"]) > len("account"))
    return value.span(value.lastindex) if valid else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Findings as (kind, start, end) in code points, end exclusive, ordered by
    kind and start. Findings of one kind don't overlap: the leftmost is taken,
    and what fails its validation is passed over as a whole."""
    if not text:
        return []
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, (anchor, length) in _ANCHORS.iter(text):
        at, after = last + 1 - length, last + 1
        if anchor == "digit":
            if at >= done["ip"]:
                if m := _IP.match(text, at):
                    take("ip", at, m.end(), all(_at_most_255(x) for x in m.groups()))
                else:  # nor can it begin at a later digit of this run
                    done["ip"] = _DIGITS.match(text, at).end()
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, after)):
                take("email", start, m.end(), True)
        elif anchor == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 8 <= sum(map(str.isdecimal, m[0])) <= 15)
        elif at >= done["account"]:
            if anchor == "login" and (m := _LOGIN.match(text, after)):
                take("account", after, m.end(), True)
            elif anchor == "iban" and (m := _IBAN.match(text, after)):
                take("account", m.start(1), m.end(1), passes_iban(m[1]))
            elif anchor == "named" and (span := _named_value(text, at)):
                take("account", *span, True)
            elif anchor == "key" and (m := _ACCESS_KEY.match(text, after)):
                take("account", at, m.end(), True)
    return [span for kind in KINDS for span in found[kind]]


def redact_text(text: str | None) -> str | None:
    """The text with each finding replaced by its kind in angle brackets;
    overlapping findings become one, named after the first."""
    spans = sorted(find_spans(text), key=lambda span: (span[1], -span[2]))
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def spans(text: Column) -> Column:
    """Findings of a text column: array of (kind, start, end) as ``find_spans``
    orders them; null and empty texts have none."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        found = ([{"kind": k, "start": s, "end": e} for k, s, e in find_spans(text.as_py())] for text in texts)
        return pa.array(found, kind)

    return find(text)


def redacted(text: Column) -> Column:
    """A text column with its findings replaced; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array((redact_text(text.as_py()) for text in texts), pa.string())

    return redact(text)


def _listing(found: str) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of findings of each base kind, the SHA-256 of
    the listing of base findings, and the listing of all findings as
    ``kind:start:end`` joined by commas."""
    found = docs.select("doc_id", spans(F.col("text")).alias("found"))
    return (
        found.withColumn("base", F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS)))
        .select(
            "doc_id",
            *(
                F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
                for kind in BASE_KINDS
            ),
            F.sha2(_listing("base"), 256).alias("base_sha256"),
            _listing("found").alias("spans"),
        )
    )


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every whole text of the corpus; see ``span_digests``."""
    return span_digests(read_table(spark, tables_dir, "documents"))
