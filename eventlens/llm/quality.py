"""Score document quality with two classifiers that teach each other.

One classifier sees only the text, the other only what is recorded about the
document (its source, language, size). Both start from the labelled documents.
In every round each one labels the unlabelled documents it is sure of, and the
other learns from these labels too. Their calibrated opinions are then combined
and applied to all documents.

All unlabelled documents take part. Their features are written once, as a table much
smaller than the texts; every step of fitting adds up a few thousand sums over it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import materialize
from eventlens.llm.text import column_bytes, map_text, row_of, with_columns, word_hashes

# Labelled documents that the classifiers learn from at most.
LABELLED_ROWS = 20_000
ROUNDS = 3
# Newton steps of each round over the unlabelled documents.
STEPS = 8
CONFIDENT = 0.95
METADATA = ("source", "lang", "n_chars")
_SLOTS = 64

# Kinds of bytes whose shares of a text describe its style.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"()-",
          b"!?", b"|", b"#$%&*@^~", b"<>{}[]/\\=+_`", bytes(range(128, 256))]
_KIND = np.full(256, len(_KINDS), np.int64)
for _number, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _number


def text_view(column: pa.Array) -> np.ndarray:
    """A row of features for each text: shares of kinds of bytes, repeated words, length."""
    data, offsets = column_bytes(column)
    rows, kinds = len(offsets) - 1, len(_KINDS) + 1
    counts = np.bincount(row_of(offsets) * kinds + _KIND[data], minlength=rows * kinds).reshape(rows, kinds)
    words, at = word_hashes(column)
    row, n_words = row_of(at), np.diff(at)
    repeats = []
    for back in (1, 2):
        same = (words[back:] == words[:-back]) & (row[back:] == row[:-back])
        repeats.append(np.bincount(row[back:][same], minlength=rows) / np.maximum(n_words, 1))
    size = np.diff(offsets)
    shares = counts / np.maximum(size, 1)[:, None]
    return np.column_stack([np.sqrt(np.column_stack([shares, *repeats])), np.log1p(size) / 10,
                            np.log1p(size / np.maximum(n_words, 1)) / 3])


def metadata_slots(batch: pa.RecordBatch, columns: tuple[str, ...]) -> np.ndarray:
    """A row for each document with the slot of every recorded value; numbers count by magnitude."""
    out = np.zeros((batch.num_rows, len(columns)), np.uint8)
    for k, name in enumerate(columns):
        for i, value in enumerate(batch.column(name).to_pylist()):
            if isinstance(value, int | float):
                value = int(np.log2(value + 1) * 2) if 0 <= value < float("inf") else None
            out[i, k] = zlib.crc32(f"{name}={value}".encode()) % _SLOTS
    return out


def metadata_view(slots: np.ndarray) -> np.ndarray:
    """A row of features for each document: 1 in the slots of its recorded values."""
    out = np.zeros((len(slots), _SLOTS))
    out[np.arange(len(slots))[:, None], slots] = 1
    return out


def _slopes(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Gradient (first column) and curvature of the log likelihood, summed over all rows."""
    x = np.column_stack([x, np.ones(len(x))])
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    return np.column_stack([x.T @ (y - p), (x * (p * (1 - p) + 1e-9)[:, None]).T @ x])


def _newton_step(slopes: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    return np.linalg.solve(slopes[:, 1:] + np.diag(ridge), slopes[:, 0] - ridge * weights)


@dataclass(frozen=True)
class Logistic:
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray) -> Logistic:
        """Regularised logistic regression by Newton steps."""
        weights = np.zeros(x.shape[1] + 1)
        for _ in range(25):
            step = _newton_step(_slopes(x, y, weights), weights)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return Logistic(weights)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))


@dataclass(frozen=True)
class View:
    """A classifier of one kind of features, with its calibration."""

    model: Logistic
    calibration: Logistic

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.calibration.logit(self.model.logit(x)[:, None])


@dataclass(frozen=True)
class QualityModel:
    text: View
    metadata: View
    both: Logistic
    columns: tuple[str, ...]

    def score(self, batch: pa.RecordBatch, text: str) -> np.ndarray:
        return self.both.probability(np.column_stack([
            self.text.logit(text_view(batch.column(text))), self.metadata.logit(metadata_view(metadata_slots(batch, self.columns)))]))


def _views(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Both kinds of features from the bytes that ``_seen`` stores."""
    text, slots = (b"".join(batch.column(name).to_pylist()) for name in ("text", "metadata"))
    return [np.frombuffer(text, np.float64).reshape(batch.num_rows, -1), metadata_view(np.frombuffer(slots, np.uint8).reshape(batch.num_rows, -1))]


def _taught_slopes(unlabelled: DataFrame, teachers: list[View], weights: list[np.ndarray],
                   confident: float) -> list[tuple[np.ndarray, float]]:
    """For each pupil the slopes over all rows that the other one is sure of, and how many these are."""
    sizes = [len(w) * (len(w) + 1) for w in weights]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes) + 2)
        for batch in batches:
            if not batch.num_rows:
                continue
            views, parts, counts = _views(batch), [], []
            for pupil, teacher in ((0, 1), (1, 0)):
                p = 1 / (1 + np.exp(-teachers[teacher].logit(views[teacher])))
                sure = (p >= confident) | (p <= 1 - confident)
                parts.append(_slopes(views[pupil][sure], (p[sure] > 0.5).astype(float), weights[pupil]).ravel())
                counts.append(sure.sum())
            total += np.concatenate([*parts, counts])
        yield pa.record_batch({"place": np.arange(len(total)), "value": total})
    found = unlabelled.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(sum(sizes) + 2)
    for place, value in found:
        total[place] = value
    first, second, counts = np.split(total, np.cumsum(sizes))
    return [(part.reshape(len(w), -1), n) for part, w, n in zip((first, second), weights, counts, strict=True)]


def co_train(views: list[np.ndarray], labels: np.ndarray, unlabelled: DataFrame, rounds: int = ROUNDS,
             confident: float = CONFIDENT) -> tuple[list[View], Logistic]:
    """Train a classifier for each of two views of labelled rows and of the table ``unlabelled``.

    Every fourth row of each label is kept for calibration and for weighing the
    views. Labels that the classifiers give each other count no more, together, than the
    true ones, however many documents there are.
    """
    held = np.sort(np.concatenate([np.flatnonzero(labels == value)[::4] for value in (0, 1)]))
    fitted = np.setdiff1d(np.arange(len(labels)), held)

    def calibrated(models: list[Logistic]) -> list[View]:
        return [View(m, Logistic.fit(m.logit(x[held])[:, None], labels[held])) for m, x in zip(models, views, strict=True)]
    trained = calibrated([Logistic.fit(x[fitted], labels[fitted]) for x in views])
    for _ in range(rounds - 1):
        weights = [np.zeros(x.shape[1] + 1) for x in views]
        for _ in range(STEPS):
            taught = _taught_slopes(unlabelled, trained, weights, confident)
            steps = [_newton_step(_slopes(x[fitted], labels[fitted], w) + slopes * min(1.0, len(fitted) / max(n, 1.0)), w)
                     for x, w, (slopes, n) in zip(views, weights, taught, strict=True)]
            weights = [w + step for w, step in zip(weights, steps, strict=True)]
            if max(np.abs(step).max() for step in steps) < 1e-2:
                break
        trained = calibrated([Logistic(w) for w in weights])
    opinions = np.column_stack([view.logit(x[held]) for view, x in zip(trained, views, strict=True)])
    return trained, Logistic.fit(opinions, labels[held])


def _seen(docs: DataFrame, marked: DataFrame, text: str, columns: tuple[str, ...], doc_id: str) -> DataFrame:
    """The features of every document as bytes, beside its ``id`` and ``label`` (null if it has none)."""
    known = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), *(F.col(c).alias(f"m_{c}") for c in columns))
    rows = known.join(F.broadcast(marked), "id", "left")

    def look(batch: pa.RecordBatch) -> pa.RecordBatch:
        plain = pa.RecordBatch.from_arrays([batch.column(f"m_{c}") for c in columns], names=list(columns))
        stored = [pa.array([row.tobytes() for row in view], pa.binary())
                  for view in (text_view(batch.column("text")), metadata_slots(plain, columns))]
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *stored], names=["id", "label", "text", "metadata"])
    id_type = rows.schema["id"].dataType.simpleString()
    return materialize(map_text(rows, "text", look, f"id {id_type}, label double, text binary, metadata binary"), "quality-features")


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", columns: tuple[str, ...] = METADATA,
                  labelled_rows: int = LABELLED_ROWS) -> QualityModel | None:
    """Learn from ``labels`` (1 good, 0 bad) and from all unlabelled rows of ``docs``.

    At most ``labelled_rows`` labels are used, drawn by a hash of the document's id; other
    documents count as unlabelled. Of different labels for one document the lower counts;
    null labels and ids are ignored. Returns None unless each label occurs at
    least eight times, as nothing can be learnt then.
    """
    marked = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).dropna()
              .groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id", F.lit(7)), "id").limit(labelled_rows))
    seen = _seen(docs, marked, text, columns, doc_id)
    found = (seen.where("label is not null").groupBy("id").agg(F.min(F.struct("label", "text", "metadata")).alias("row"))
             .select("id", "row.*").orderBy("id").toArrow())
    known = found.column("label").to_numpy()
    if min((known == 0).sum(), (known == 1).sum()) < 8:
        return None
    (text_model, metadata_model), both = co_train(_views(found), known, seen.where("label is null").select("text", "metadata"))
    return QualityModel(text_model, metadata_model, both, columns)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``good`` (score at or above ``threshold``) to ``docs``.

    Without a model every document scores 1. Null texts are scored as empty
    ones. Columns already called so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = np.ones(batch.num_rows) if shared.value is None else shared.value.score(batch, text)
        return with_columns(batch, {"quality_score": pa.array(own), "good": pa.array(own >= threshold)})
    rows = docs.drop("quality_score", "good")
    return map_text(rows, text, score, rows.withColumns({"quality_score": F.lit(0.0), "good": F.lit(True)}).schema)
