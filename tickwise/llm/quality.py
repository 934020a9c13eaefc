"""Quality scores by co-training a text classifier and a metadata classifier.

One logistic model sees only the text, as shares of characters, words and lines.
The other sees only the metadata: language, source and length.  Over several
rounds each hands the other the unlabelled documents it is surest of, as further
training rows.  Held-out labels then calibrate both views and weigh them into
one score, by which every document is judged.

The fit uses a bounded number of rows, ``FIT_ROWS`` labelled and as many
unlabelled ones, chosen by a hash of their id.  Features and scores cover every
document and the whole of each text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import sliced
from tickwise.llm.samples import hashed_part
from tickwise.session import materialize

FIT_ROWS = 8000
ROUNDS = 4
CONFIDENT = 0.97
PER_ROUND = 200
SOURCE_BUCKETS = 32
LANG_BUCKETS = 8
KEEP_FROM = 0.5

_LETTERS_LOW = bytes(range(97, 123))
_LETTERS_UP = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_PLAIN = b" \n\t\r.,;:'\"-()?" + bytes(range(128, 256))


def text_features(text: str) -> list[float]:
    """Shares that describe a whole text, all defined for an empty one."""
    body = text.encode("utf-8", "replace")
    n = len(body) or 1
    low = len(body) - len(body.translate(None, _LETTERS_LOW))
    up = len(body) - len(body.translate(None, _LETTERS_UP))
    digits = len(body) - len(body.translate(None, _DIGITS))
    marks = len(body.translate(None, _LETTERS_LOW + _LETTERS_UP + _DIGITS + _PLAIN))
    words = body.split()
    n_words = len(words) or 1
    counts = Counter(words)
    lines = body.split(b"\n")
    return [
        math.log1p(len(words)),
        up / (up + low + 1),
        digits / n,
        min(1.0, 20 * marks / n),
        marks / n,
        len(counts) / n_words,
        len(counts) / math.sqrt(n_words),
        max(counts.values(), default=0) / n_words,
        1 - len(set(lines)) / len(lines),
        min(30.0, (n - n_words) / n_words) / 10,
        min(1.0, n_words / len(lines) / 100),
        float(n_words < 20),
        body.count(b"|") / n_words,
        body.count(b"!") / n_words,
    ]


def metadata_features(lang: str | None, source: str | None, n_chars: int | None) -> list[float]:
    """Hashed language and source, and the stated length."""
    out = [0.0] * (LANG_BUCKETS + SOURCE_BUCKETS + 2)
    out[crc32((lang or "").encode()) % LANG_BUCKETS] = 1.0
    out[LANG_BUCKETS + crc32((source or "").encode()) % SOURCE_BUCKETS] = 1.0
    out[-2] = math.log1p(max(0, n_chars or 0)) / 5
    out[-1] = float(n_chars is None)
    return out


@dataclass
class Logistic:
    """Ridge logistic regression on standardised columns, fitted by Newton steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
        mean, scale = x.mean(0), x.std(0) + 1e-6
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        w = np.zeros(z.shape[1])
        penalty = np.full(len(w), ridge)
        penalty[-1] = 1e-3
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            slope = z.T @ (p - y) + penalty * w
            curve = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty)
            step = np.linalg.solve(curve, slope)
            w -= np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, w)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -20, 20)


@dataclass
class QualityModel:
    """Two views and the weights that calibrate and join their log-odds."""

    text: Logistic
    metadata: Logistic
    joint: Logistic

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        views = np.column_stack([self.text.margin(text), self.metadata.margin(metadata)])
        return 1 / (1 + np.exp(-self.joint.margin(views)))


def co_train(
    labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: tuple[np.ndarray, np.ndarray], rounds: int = ROUNDS
) -> QualityModel:
    """Fit both views on three quarters of the labels, let them teach each other, and calibrate on the rest."""
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    check = held if held.any() else ~held
    rows = [view[~held] for view in labelled]
    targets = [y[~held], y[~held]]
    free = np.ones(len(pool[0]), bool)
    models = [Logistic.fit(x, t) for x, t in zip(rows, targets, strict=True)]
    for _ in range(rounds):
        for teacher, pupil in ((0, 1), (1, 0)):
            if not free.any():
                break
            p = 1 / (1 + np.exp(-models[teacher].margin(pool[teacher])))
            for label, sure in ((1.0, p), (0.0, 1 - p)):
                best = np.flatnonzero(free & (sure >= CONFIDENT))
                best = best[np.argsort(-sure[best], kind="stable")][:PER_ROUND]
                free[best] = False
                rows[pupil] = np.concatenate([rows[pupil], pool[pupil][best]])
                targets[pupil] = np.concatenate([targets[pupil], np.full(len(best), label)])
        models = [Logistic.fit(x, t) for x, t in zip(rows, targets, strict=True)]
    views = np.column_stack([m.margin(x[check]) for m, x in zip(models, labelled, strict=True)])
    return QualityModel(*models, Logistic.fit(views, y[check]))


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id with the two views' features, one row per input row; missing metadata columns count as null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.float32())
        for batch in sliced(batches):
            texts = [text_features(x or "") for x in batch.column("text").to_pylist()]
            columns = (batch.column(c).to_pylist() for c in ("lang", "source", "n_chars"))
            metadata = [metadata_features(*row) for row in zip(*columns, strict=True)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(texts, kind), pa.array(metadata, kind)],
                names=["doc_id", "text_view", "metadata_view"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    given = [
        (F.col(c) if c in docs.columns else F.lit(None)).cast(t).alias(c)
        for c, t in (("lang", "string"), ("source", "string"), ("n_chars", "long"))
    ]
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *given).mapInArrow(
        run, f"doc_id {kind}, text_view array<float>, metadata_view array<float>"
    )


def _sample(rows: DataFrame, n: int) -> list:
    """Up to ``n`` rows, chosen by a hash of their id; few more than ``n`` reach the driver."""
    return hashed_part(rows, n, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).collect()


def quality_scores(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc_id``, ``score`` (probability of good quality) and ``kept`` for every document row.

    ``labels`` has doc_id and quality, 1 for good and 0 for bad; null labels are
    ignored.  With labels of one class only, or none, nothing can be told apart:
    every document scores 1 and is kept.
    """
    features = materialize(document_features(docs))
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = _sample(features.join(known, "doc_id"), fit_rows)
    y = np.array([float(r["quality"] > 0) for r in rows])
    if len(set(y)) < 2:
        return features.select("doc_id", F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    pool = _sample(features.join(known, "doc_id", "left_anti"), fit_rows) or rows
    views = [tuple(np.array([r[c] for r in part], float) for c in ("text_view", "metadata_view")) for part in (rows, pool)]
    model = co_train(views[0], y, views[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            text, metadata = (
                batch.column(c).flatten().to_numpy().astype(float).reshape(batch.num_rows, -1)
                for c in ("text_view", "metadata_view")
            )
            score = model.score(text, metadata)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(score), pa.array(score >= keep_from)], names=["doc_id", "score", "kept"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(run, f"doc_id {kind}, score double, kept boolean")
