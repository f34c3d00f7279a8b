"""Judging URLs by rules and by the words in their names.

Host names join words without a space. A unigram model splits them: of all
ways to cut a name into known words and unknown rests, the Viterbi search
takes the likeliest. Its words are those that the pages themselves use, counted
over all of them, besides the short lists below. Multinomial naive Bayes then scores the words of host and
path. It learns from the corpus itself, where hosts with a plain cue word serve
as examples of what to block and all others of what to allow; so it also
learns the words that such hosts use beside the cues.

What tasks receive is one number for each word: those of the lists and at most
``MOST_WORDS`` others.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.sources.tables import read_table

#: Words that mark a host as advertising, tracking, gambling, fraud or adult content.
CUES = frozenset(
    "ads adserver advert adult bet bets betting bingo camgirls casino clickbait doubleclick escort escorts gambling "
    "jackpot lottery malware payday phishing pills poker popads porn roulette sex slots spam track tracker tracking "
    "viagra xxx".split()
)
#: Other words that names are cut into.
WORDS = frozenset(
    "about account africa album america api app apps archive art asia auto baby bank best big bike blog board boat book "
    "books business buy cam card cars cash cdn cheap chat city class click cloud club code com company cook data date "
    "deal deals design dev digital direct docs doctor download drug east edu example family farm fast film fish forum "
    "free fun game games garden girls gold green group guide health help home host hotel house image img info insurance "
    "jobs kids lab law learn library life link live loan loans login love magazine mail market media medicine mobile "
    "money movie museum music net network new news north now offer online open org page party phone photo play post "
    "press prize pro radio real review river sale school science search server service shop site social software "
    "south sport static stats store story style super team tech test time top tour town travel video web west wiki "
    "win winner work world".split()
)
NAME, NUMBER = "<name>", "<number>"
#: The words learned from texts are the most frequent, each on some pages at least.
MOST_WORDS, LEAST_PAGES = 50_000, 3
#: So many tokens of the overall mix are added to what either class has shown.
SMOOTHING = 100

#: (verdict, host, path): the rule holds for the host and its subdomains where
#: the path begins with the rule's; the longest rule that fits wins.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_PARTS = re.compile(r"[^\W\d_]+|\d+")


@dataclass(frozen=True)
class WordModel:
    """Log probabilities (base 10) of the known words. An unknown rest costs
    ``rest`` and ``letter`` for each of its letters, which keeps names whole
    unless known words explain most of them."""

    costs: dict[str, float]
    rest: float = -3.0
    letter: float = -0.8

    @classmethod
    def of(cls, counts: dict[str, int]) -> WordModel:
        """Half of the probability follows the counts, half is spread over the lists."""
        listed, total = CUES | WORDS, sum(counts.values()) or 1
        shares = {w: 0.5 * counts.get(w, 0) / total + (0.5 / len(listed) if w in listed else 0.0) for w in listed | counts.keys()}
        return cls({w: log(share, 10) for w, share in shares.items()})

    def split(self, name: str) -> list[str]:
        """The likeliest cut of a run of letters; unknown rests come as <name>."""
        longest = 20
        best: list[tuple[float, int, bool]] = [(0.0, 0, True)]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - longest), end):
                cost = self.costs.get(name[start:end])
                if cost is not None:
                    options.append((best[start][0] + cost, start, True))
            score, start, known = best[end - 1]
            if known:
                options.append((score + self.rest + self.letter, end - 1, False))
            else:
                options.append((score + self.letter, start, False))
            best.append(max(options))
        found, end = [], len(name)
        while end:
            _, start, known = best[end]
            found.append(name[start:end] if known else NAME)
            end = start
        return found[::-1]

    def tokens(self, text: str) -> list[str]:
        """Words of a host or path; digits come as <number>."""
        return [t for part in _PARTS.findall(text.lower()) for t in ([NUMBER] if part.isdigit() else self.split(part))]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both are empty without ``://``."""
    shape = r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, shape, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, shape, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(texts: DataFrame) -> dict[str, int]:
    """On how many pages each word stands in the column ``text``, markup aside."""
    words = F.split(F.lower(F.regexp_replace("text", "<[^<>]*>", " ")), "[^a-z]+")
    found = texts.select(F.explode(F.array_distinct(words)).alias("word")).where(F.length("word").between(3, 20))
    common = found.groupBy("word").count().where(F.col("count") >= LEAST_PAGES).orderBy(F.desc("count"), "word").limit(MOST_WORDS)
    # As one row, so that the partitions' lists are merged in a task and not on the driver.
    return dict(common.agg(F.collect_list(F.struct("word", "count"))).first()[0])


def learn_weights(urls: DataFrame, words: WordModel) -> dict[str, float]:
    """Naive Bayes weights from the columns host and path: per token the log of
    how much likelier it is on hosts with a cue word. The prior has the key ''."""

    @F.arrow_udf("struct<blocked:boolean,tokens:array<string>>")
    def tokenised(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        split = lru_cache(1 << 16)(words.tokens)
        rows = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            found = split(host)
            rows.append({"blocked": not CUES.isdisjoint(found), "tokens": ["", *found, *words.tokens(path)]})
        return pa.array(rows, pa.struct([("blocked", pa.bool_()), ("tokens", pa.list_(pa.string()))]))

    seen = urls.select(tokenised("host", "path").alias("t")).select("t.blocked", F.explode("t.tokens").alias("token"))
    counts = {(r["blocked"], r["token"]): r["count"] for r in seen.groupBy("blocked", "token").count().collect()}
    for cue in CUES:
        counts[True, cue] = counts.get((True, cue), 0) + 1
    known = [*words.costs, NAME, NUMBER]
    shown = {b: sum(counts.get((b, t), 0) for t in known) for b in (True, False)}

    def weight(token: str) -> float:
        blocked, allowed = counts.get((True, token), 0), counts.get((False, token), 0)
        usual = SMOOTHING * (blocked + allowed) / (shown[True] + shown[False])
        if not usual:
            return 0.0
        return log((blocked + usual) / (shown[True] + SMOOTHING)) - log((allowed + usual) / (shown[False] + SMOOTHING))

    weights = {token: weight(token) for token in known}
    return weights | {"": log((counts.get((True, ""), 0) + 1) / (counts.get((False, ""), 0) + 1))}


def judge_urls(pages: DataFrame, rules=RULES, text: Column | None = None) -> DataFrame:
    """Judge the column ``url`` of every row of ``pages`` (page_id, url), with words
    learned from ``text`` if given.

    Returns page_id, host, path, the ``rule`` that fits (else null), ``verdict``
    (the rule's, else block if the words' ``score``, the log odds, is above 0)
    and the score. Null and malformed URLs have no words and follow the prior.
    Repeated rows are judged each, null texts hold no word, other columns are
    ignored, and an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    words = WordModel.of({} if text is None else word_counts(pages.select(text.alias("text"))))
    weights = learn_weights(urls, words)

    @F.arrow_udf("double")
    def scored(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        of_host = lru_cache(1 << 16)(lambda host: sum(weights[t] for t in words.tokens(host)))
        pairs = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array([weights[""] + of_host(h) + sum(weights[t] for t in words.tokens(p)) for h, p in pairs], pa.float64())

    judged = urls.select("*", scored("host", "path").alias("score"), fitting_rule(F.col("host"), F.col("path"), rules).alias("r"))
    by_words = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "r.rule", F.coalesce("r.verdict", by_words).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page of the corpus; see ``judge_urls``."""
    return judge_urls(read_table(spark, tables_dir, "pages"), text=F.col("html"))
