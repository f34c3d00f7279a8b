"""Document quality by co-training.

Two classifiers look at separate views of a document: one at figures of its
text and all its words, one at its metadata. Over some rounds each labels the
unlabelled documents that it is sure of, and the other learns from those as well.
Both are then calibrated on labelled documents that neither learned from, and
combined by what each proves to be worth there. Toxic texts are learned in the same
way, as many of them are well written.

Every document takes part in every round. Its views are written once as a table,
and what a classifier learns from are sums over that table: how many documents of
each class hold a word, and the gradient and curvature of its loss. Their size
doesn't grow with the corpus. Labelled documents are sampled by the hash of doc_id
(``MAX_LABELLED``); labels passed on weigh at most as much as those in each class.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.session import cut_lineage
from tripsentinel.sources.tables import read_table

MAX_LABELLED = 10_000
ROUNDS = 3
#: Steps of Newton's method for the first fit, and in each round after it.
FIRST_STEPS, STEPS = 10, 2
#: How sure a view has to be to pass a label on.
SURE = 0.97
#: Documents with a lower probability of good quality are rejected.
THRESHOLD = 0.5
#: Documents with this probability of being toxic are rejected, too.
TOXIC = 0.5
#: Words count by hash bucket. A bucket tells something if so many documents hold
#: it and they are so unevenly spread over the classes (chi-squared).
WORD_BUCKETS, WORD_DOCUMENTS, WORD_SPREAD = 1 << 15, 5, 20.0
#: Documents that a task looks at together, which bounds its memory.
TOGETHER = 1000
TARGETS = ("quality", "toxic")
VIEW_COLUMNS = ("text", "lang", "source", "n_chars")

_UPPER, _DIGITS = slice(65, 91), slice(48, 58)
_SYMBOLS = np.array([c in b"#$%&*+/<=>@[\\]^_`{|}~" for c in range(256)])
_BUCKETS = 24
_FIGURES, _METADATA = 8, 2 * _BUCKETS + 2
_WORD = re.compile(r"[^\W\d_]+")


def word_buckets(text: str | None) -> list[int]:
    """Hash buckets of the distinct words of a text, in any order."""
    words = set(_WORD.findall((text or "").lower()))
    return list({zlib.crc32(word.encode()) % WORD_BUCKETS for word in words})


def text_figures(text: str | None) -> list[float]:
    """Shares of symbols, bars, exclamation marks, capitals and digits among
    the bytes of a text; shares of repeated and of distinct words; its length."""
    plain = (text or "").encode()
    counts = np.bincount(np.frombuffer(plain, np.uint8), minlength=256)
    words = plain.split()
    n, m = max(1, len(plain)), max(1, len(words))
    return [
        counts[_SYMBOLS].sum() / n, counts[ord("|")] / n, counts[ord("!")] / n, counts[_UPPER].sum() / n,
        counts[_DIGITS].sum() / n, sum(map(eq, words, words[1:])) / m, len(set(words)) / m, np.log1p(len(words)),
    ]


def metadata_view(lang: str | None, source: str | None, n_chars: int | None) -> list[float]:
    """Language and source by hash bucket, and the recorded length."""
    row = [0.0] * _METADATA
    row[zlib.crc32((lang or "").encode()) % _BUCKETS] = 1.0
    row[_BUCKETS + zlib.crc32((source or "").encode()) % _BUCKETS] = 1.0
    row[-2:] = [float(np.log1p(max(0, n_chars or 0))), float(n_chars is None)]
    return row


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def newton_sums(x: np.ndarray, y: np.ndarray, share: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the logistic loss over some rows. The curvature
    of rows that are certain is not let down to 0, so steps stay short."""
    p = probability(x @ weights)
    return x.T @ (share * (y - p)), (x * (share * np.maximum(p * (1 - p), 0.05))[:, None]).T @ x


def newton_step(weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """The next weights, with a ridge penalty on all but the last, the constant."""
    ridge = np.r_[np.full(len(weights) - 1, penalty), 1e-3]
    return weights + np.linalg.solve(curvature + np.diag(ridge), gradient - ridge * weights)


def fit_small(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression on few rows, with a constant."""
    x, weights = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(50):
        weights = newton_step(weights, *newton_sums(x, y, np.ones(len(x)), weights))
    return weights


@dataclass(frozen=True)
class Batch:
    """Both views of some documents; ``words`` holds the word buckets of all,
    ``owner`` the row of each. Labels are 1, 0 or -1 (none)."""

    figures: np.ndarray
    metadata: np.ndarray
    words: np.ndarray
    owner: np.ndarray
    labels: dict[str, np.ndarray] = field(default_factory=dict)
    held_out: np.ndarray | None = None

    @classmethod
    def of(cls, figures: pa.Array, metadata: pa.Array, words: pa.Array, **more) -> Batch:
        n = len(figures)
        owner = np.repeat(np.arange(n), np.asarray(words.value_lengths(), np.int64))
        flat = [np.asarray(a.flatten(), np.float64).reshape(n, -1) for a in (figures, metadata)] if n else [np.zeros((0, w)) for w in (_FIGURES, _METADATA)]
        return cls(*flat, np.asarray(words.flatten(), np.int64), owner, **more)


@dataclass(frozen=True)
class CoTrained:
    """Both views' classifiers for one label and the weights that combine them.
    Without examples of both classes every document gets ``base``."""

    base: float
    scale: tuple[np.ndarray, np.ndarray]
    known: bool = True
    words: np.ndarray = field(default_factory=lambda: np.zeros(WORD_BUCKETS))
    weights: tuple[np.ndarray, np.ndarray] = (np.zeros(_FIGURES + 2), np.zeros(_METADATA + 1))
    calibrated: tuple[np.ndarray, np.ndarray] | None = None
    combined: np.ndarray | None = None

    def views(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """What each classifier sees: scaled figures and the sum of the words'
        log odds; scaled metadata. Both end in a constant."""
        (middle, spread), ones = self.scale, np.ones(len(batch.figures))
        odds = np.bincount(batch.owner, self.words[batch.words], minlength=len(ones))
        figures, metadata = ((x - m) / s for x, m, s in zip((batch.figures, batch.metadata), np.split(middle, [_FIGURES]), np.split(spread, [_FIGURES])))
        return np.c_[figures, odds, ones], np.c_[metadata, ones]

    def logits(self, batch: Batch) -> list[np.ndarray]:
        return [np.clip(x @ w, -30, 30) for x, w in zip(self.views(batch), self.weights)]

    def score(self, batch: Batch) -> np.ndarray:
        """Columns: probability of the label by text, by metadata and by both."""
        if not self.known:
            return np.full((len(batch.figures), 3), self.base)
        logits = self.logits(batch)
        each = [probability(a * x + b) for (a, b), x in zip(self.calibrated, logits)]
        return np.c_[each[0], each[1], probability(np.c_[logits[0], logits[1], np.ones(len(logits[0]))] @ self.combined)]


@dataclass(frozen=True)
class QualityModel:
    """Classifiers of good quality and of toxic texts."""

    quality: CoTrained
    toxic: CoTrained

    def score(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Columns: probability of good quality by text, by metadata and by both, and of being toxic."""
        found = [np.zeros((0, 4))]
        for start in range(0, len(columns[0]), TOGETHER):
            batch = Batch.of(*_views([c.slice(start, TOGETHER) for c in columns]))
            found.append(np.c_[self.quality.score(batch), self.toxic.score(batch)[:, 2]])
        return np.concatenate(found)


def _views(columns: Sequence[pa.Array]) -> tuple[pa.Array, pa.Array, pa.Array]:
    texts, *metadata = columns
    figures, words = [], []
    for text in texts:
        plain = text.as_py()
        figures.append(text_figures(plain))
        words.append(np.array(word_buckets(plain), np.int32))
    rows = [metadata_view(*row) for row in zip(*(m.to_pylist() for m in metadata))]
    return pa.array(figures, pa.list_(pa.float64())), pa.array(rows, pa.list_(pa.float64())), pa.array(words, pa.list_(pa.int32()))


def _labels_to_learn(batch: Batch, target: str, teacher: CoTrained | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view the documents' labels (-1: none) and whether these were passed on.
    A label that nobody gave comes from the other view of ``teacher``, if it is sure."""
    given = batch.labels[target]
    own = np.where(batch.held_out, -1, given)
    if teacher is None:
        return [(own, np.zeros(len(own), bool))] * 2
    found = []
    for p in map(probability, reversed(teacher.logits(batch))):
        passed = (given < 0) & ((p >= SURE) | (p <= 1 - SURE))
        found.append((np.where(passed, p >= SURE, own), passed))
    return found


def _summed(rows: DataFrame, size: int, statistic: Callable[[Batch], np.ndarray]) -> np.ndarray:
    """Sum of a vector of ``size`` over all batches of the table of views. Each
    partition adds up its own; only sums by position leave the tasks."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for b in (whole.slice(start, TOGETHER) for whole in batches for start in range(0, len(whole), TOGETHER)):
            labels = {t: np.asarray(b[t], np.int64) for t in TARGETS}
            held_out = np.asarray(b["held_out"].to_numpy(zero_copy_only=False), bool)
            total += statistic(Batch.of(b["figures"], b["metadata"], b["words"], labels=labels, held_out=held_out))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], names=["at", "value"])

    found = rows.mapInArrow(sums, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[np.asarray(found["at"], np.int64)] = np.asarray(found["value"])
    return total


def _word_odds(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Log odds of class 1 for each bucket from the number of documents of each
    class (rows) that hold it, and of all; 0 for buckets that tell nothing."""
    n, share = counts.sum(axis=0), documents[1] / documents.sum()
    spread = (counts[1] - n * share) ** 2 / np.maximum(n * share * (1 - share), 1e-9)
    odds = np.log((counts[1] + 0.5) / (documents[1] + 1)) - np.log((counts[0] + 0.5) / (documents[0] + 1))
    return np.where((n >= WORD_DOCUMENTS) & (spread >= WORD_SPREAD), odds, 0.0)


def _taught(rows: DataFrame, models: dict[str, CoTrained], teachers: dict[str, CoTrained] | None, steps: int) -> dict[str, CoTrained]:
    """The classifiers after learning from ``rows``: given labels and, with
    ``teachers``, those that these pass on."""
    names = [t for t in models if models[t].known]
    if not names:
        return models
    per_target = 4 * (WORD_BUCKETS + 2)

    def labels(batch: Batch, name: str) -> list[tuple[np.ndarray, np.ndarray]]:
        return _labels_to_learn(batch, name, teachers and teachers[name])

    def counted(batch: Batch) -> np.ndarray:
        """By target: documents by view, origin and class; those with each word by origin and class."""
        out = []
        for name in names:
            kinds = [np.where(y >= 0, 2 * passed + y, 4) for y, passed in labels(batch, name)]
            out += [np.bincount(kind, minlength=5)[:4] for kind in kinds]
            at = kinds[0][batch.owner] * WORD_BUCKETS + batch.words
            out.append(np.bincount(at, minlength=5 * WORD_BUCKETS)[: 4 * WORD_BUCKETS])
        return np.concatenate(out)

    models, shares = dict(models), {}
    for name, found in zip(names, _summed(rows, len(names) * per_target, counted).reshape(len(names), -1)):
        documents = found[:8].reshape(2, 2, 2)
        # By view and class: what a label passed on weighs.
        shares[name] = np.minimum(1.0, documents[:, 0] / np.maximum(documents[:, 1], 1))
        words = found[8:].reshape(2, 2, -1)
        text = documents[0, 0] + shares[name][0] * documents[0, 1]
        models[name] = replace(models[name], words=_word_odds(words[0] + shares[name][0][:, None] * words[1], text))
    widths = [len(w) for w in models[names[0]].weights]
    for _ in range(steps):
        now = dict(models)

        def slopes(batch: Batch) -> np.ndarray:
            out = []
            for name in names:
                for x, w, (y, passed), share in zip(now[name].views(batch), now[name].weights, labels(batch, name), shares[name]):
                    some = y >= 0
                    weight = np.where(passed, share[np.maximum(y, 0)], 1.0)[some]
                    out += [part.ravel() for part in newton_sums(x[some], y[some], weight, w)]
            return np.concatenate(out)

        found = _summed(rows, len(names) * sum(d + d * d for d in widths), slopes)
        for name in names:
            weights = []
            for w in models[name].weights:
                gradient, curvature, found = np.split(found, [len(w), len(w) + len(w) ** 2])
                weights.append(newton_step(w, gradient, curvature.reshape(len(w), -1)))
            models[name] = replace(models[name], weights=tuple(weights))
    return models


def _calibrated(rows: DataFrame, models: dict[str, CoTrained]) -> dict[str, CoTrained]:
    """Weigh both views on the held-out documents of ``rows``, at most ``MAX_LABELLED``."""
    names = [t for t in models if models[t].known]

    @F.arrow_udf("array<double>")
    def logits(figures: pa.Array, metadata: pa.Array, words: pa.Array) -> pa.Array:
        batch = Batch.of(figures, metadata, words)
        return pa.array(list(np.c_[tuple(x for name in names for x in models[name].logits(batch))]), pa.list_(pa.float64()))

    if names:
        found = rows.where("held_out").select(*TARGETS, logits("figures", "metadata", "words").alias("x")).collect()
        for i, name in enumerate(names):
            own = [row for row in found if row[name] >= 0]
            x, y = np.array([row["x"][2 * i : 2 * i + 2] for row in own]), np.array([row[name] for row in own])
            each = tuple(fit_small(x[:, [view]], y) for view in (0, 1))
            models = {**models, name: replace(models[name], calibrated=each, combined=fit_small(x, y))}
    return models


def _labelled_sample(labels: DataFrame) -> DataFrame:
    """About ``MAX_LABELLED`` labelled ids, or all, by the hash of doc_id; one row each."""
    marks = [(F.col(t) if t in labels.columns else F.lit(None)).cast("int").alias(t) for t in TARGETS]
    named = labels.select("doc_id", *marks).where("doc_id is not null and (quality is not null or toxic is not null)")
    share = min(1.0, MAX_LABELLED / max(1, named.count()))
    drawn = named.where(F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1 << 30)) < int(share * (1 << 30)))
    return drawn.groupBy("doc_id").agg(*(F.max(t).alias(t) for t in TARGETS))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the documents of ``docs`` that ``labels`` (doc_id, quality 0/1 and,
    if known, toxic 0/1) names, and on all others without a label."""

    @F.arrow_udf("struct<figures:array<double>,metadata:array<double>,words:array<int>>")
    def viewed(*columns: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(_views(columns), names=["figures", "metadata", "words"])

    marked = docs.select("doc_id", viewed(*VIEW_COLUMNS).alias("v")).join(F.broadcast(_labelled_sample(labels)), "doc_id", "left")
    marks = [F.coalesce((F.col(t) > 0).cast("int"), F.lit(-1)).alias(t) for t in TARGETS]
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 < 3, F.lit(False))
    rows = cut_lineage(marked.select("doc_id", "v.*", *marks, held_out.alias("held_out")), "quality-views")
    labelled = cut_lineage(rows.where("quality >= 0 or toxic >= 0").dropDuplicates(["doc_id"]), "quality-labelled")
    seen = labelled.select("figures", "metadata", "held_out", *TARGETS).collect()
    x = np.array([row["figures"] + row["metadata"] for row in seen]).reshape(len(seen), _FIGURES + _METADATA)
    # What no labelled document varies in keeps its own scale.
    spread = x.std(axis=0) if seen else np.zeros(x.shape[1])
    scale = (x.mean(axis=0) if seen else spread, np.where(spread > 1e-6, spread, 1.0))
    models = {}
    for target, unknown in zip(TARGETS, (1.0, 0.0)):
        given = [(row["held_out"], row[target]) for row in seen if row[target] >= 0]
        base = float(np.mean([label for _, label in given])) if given else unknown
        models[target] = CoTrained(base, scale, known=len(set(given)) == 4)
    models = _taught(labelled, models, None, FIRST_STEPS)
    for _ in range(ROUNDS):
        models = _taught(rows, models, models, STEPS)
    return QualityModel(**_calibrated(labelled, models))


def quality_scores(model: QualityModel, *columns: Column | str) -> Column:
    """Struct of the probabilities ``by_text``, ``by_metadata``, ``quality`` and ``toxic``
    for the columns text, lang, source and n_chars; any of them may be null."""

    @F.arrow_udf("struct<by_text:double,by_metadata:double,quality:double,toxic:double>")
    def scored(*values: pa.Array) -> pa.Array:
        found = model.score(values)
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=["by_text", "by_metadata", *TARGETS])

    return scored(*columns or VIEW_COLUMNS)


def good_enough(score: Column) -> Column:
    """Whether a document with these ``quality_scores`` is to be kept."""
    return (score["quality"] >= THRESHOLD) & (score["toxic"] < TOXIC)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document and tell whether to ``keep`` it: its quality is good
    enough and it isn't toxic. Without labels of both classes all get the same score."""
    scored = docs.select("doc_id", quality_scores(train(docs, labels)).alias("s"))
    return scored.select("doc_id", "s.*", good_enough(F.col("s")).alias("keep"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole corpus; see ``score_documents``."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
