"""A document quality classifier on random-indexing word vectors.

Random indexing gives every word a sparse random index vector and sums, over
the whole corpus, the index vectors of the words next to it. Words are hashed
into a fixed number of buckets, so the table of sums has a fixed size however
large the corpus grows. A word counts twice: by its letters and by its shape
(case and outer symbols). A document's features are the mean of its words'
vectors with a few ratios; a two-layer network turns them into a probability,
calibrated by a temperature on labelled rows kept out of its training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrow_text import hash_strings, mix64, split_words, text_slices
from frostline.session import shared_dir

BUCKETS = 1 << 13
DIMENSIONS = 32
NONZERO = 2
TRAINING_ROWS = 20_000
HIDDEN = 24


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero components of every bucket's index
    vector."""
    h = mix64(np.arange(BUCKETS * NONZERO, dtype=np.uint64) + np.uint64(11)).reshape(BUCKETS, NONZERO)
    return (h % np.uint64(DIMENSIONS)).astype(np.int64), np.where(h >> np.uint64(63), 1.0, -1.0)


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word its form's bucket, its shape's bucket and its length, and the
    word offsets of the texts. Shapes take the upper half of the buckets."""
    words, bounds = split_words(texts, lower=False)
    if not len(words):
        return (np.zeros(0, np.int64),) * 3 + (bounds,)
    coded = words.dictionary_encode()
    distinct = coded.dictionary
    half = np.uint64(BUCKETS // 2)
    form = (hash_strings(pc.ascii_lower(distinct)) % half).astype(np.int64)
    ends = np.frombuffer(distinct.buffers()[1], dtype=np.int64)[:len(distinct) + 1]
    data = np.frombuffer(distinct.buffers()[2], dtype=np.uint8)

    def symbol(byte: np.ndarray) -> np.ndarray:  # letters and digits count alike
        letter = (byte >= 128) | ((byte | 32) >= 97) & ((byte | 32) <= 122)
        return np.where(letter, 1, np.where((byte >= 48) & (byte <= 57), 2, byte)).astype(np.uint64)

    case = (pc.utf8_is_upper(distinct).to_numpy(zero_copy_only=False) * 2
            + pc.utf8_is_lower(distinct).to_numpy(zero_copy_only=False)).astype(np.uint64)
    key = symbol(data[ends[:-1]]) * np.uint64(1024) + symbol(data[ends[1:] - 1]) * np.uint64(4) + case
    shape = (mix64(key) % half + half).astype(np.int64)
    at = coded.indices.to_numpy()
    return form[at], shape[at], np.diff(ends)[at], bounds


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all word buckets, gathered over every text of ``docs``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, sign = _index_vectors()
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for part in text_slices(batch):
                form, shape, _, bounds = _word_buckets(part.column("text"))
                inner = np.ones(max(len(form) - 1, 0), dtype=bool)
                inner[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(form))] - 1] = False
                a, b = np.flatnonzero(inner), np.flatnonzero(inner) + 1
                for word, context in ((form[a], form[b]), (form[b], form[a]), (form[a], shape[b]),
                                      (shape[a], shape[b]), (shape[b], shape[a])):
                    for k in range(NONZERO):
                        sums += np.bincount(word * DIMENSIONS + position[context, k],
                                            weights=sign[context, k], minlength=len(sums))
        table = sums.reshape(BUCKETS, DIMENSIONS)
        used = np.flatnonzero(np.abs(table).sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *[pa.array(table[used, d]) for d in range(DIMENSIONS)]],
            names=["bucket", *[f"v{d}" for d in range(DIMENSIONS)]])

    columns = [f"v{d}" for d in range(DIMENSIONS)]
    rows = (docs.select(F.col("text").cast("string").alias("text"))
            .mapInArrow(gather, "bucket long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())  # at most BUCKETS rows
    table = np.zeros((BUCKETS, DIMENSIONS))
    table[rows["bucket"].to_numpy(dtype=np.int64)] = rows[columns].to_numpy(dtype=np.float64)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    # A bucket's own index vector keeps words with like contexts apart.
    position, sign = _index_vectors()
    np.add.at(table, (np.repeat(np.arange(BUCKETS), NONZERO), position.ravel()), 0.5 * sign.ravel())
    return table.astype(np.float32)


def document_features(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, features) of every row; a text without words has zeros."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)  # fixed size, see BUCKETS

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part in text_slices(batch):
                form, shape, length, bounds = _word_buckets(part.column("text"))
                n = np.diff(bounds)
                owner = np.repeat(np.arange(len(n)), n)
                mean = np.zeros((len(n), 2 * DIMENSIONS + 3))
                for start, bucket in ((0, form), (DIMENSIONS, shape)):
                    for d in range(DIMENSIONS):
                        mean[:, start + d] = np.bincount(owner, table[bucket, d], minlength=len(n))
                pairs = np.unique(owner * BUCKETS + form)
                mean[:, -1] = np.bincount(pairs // BUCKETS, minlength=len(n))
                mean[:, -2] = np.bincount(owner, length, minlength=len(n)) / 10
                mean /= np.maximum(n, 1)[:, None]
                mean[:, -3] = np.log1p(n) / 10
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.FixedSizeListArray.from_arrays(pa.array(mean.astype(np.float32).ravel()),
                                                       mean.shape[1]).cast(pa.list_(pa.float32()))],
                    names=["doc_id", "features"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(pool, "doc_id long, features array<float>"))


class Network:
    """Two dense layers with a calibrated sigmoid output."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 60) -> None:
        """Fit to features ``x`` and labels ``y``; every fifth row calibrates.

        With labels of one kind only, the output is their share.
        """
        self.constant = float(y.mean()) if len(y) else 0.5
        self.fitted = len(y) >= 10 and 0 < self.constant < 1
        if not self.fitted:
            return
        rng = np.random.default_rng(5)
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.centre) / self.scale
        held = np.arange(len(y)) % 5 == 4
        fit_x, fit_y = x[~held], y[~held]
        shapes = [(x.shape[1], HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
        self.weights = [rng.normal(size=s) * (1 / np.sqrt(s[0]) if len(s) > 1 else 0.1) for s in shapes]
        moments = [(np.zeros(s), np.zeros(s)) for s in shapes]
        step = 0
        for _ in range(max(epochs, 3000 * 128 // max(len(fit_y), 1) if len(fit_y) < 6400 else epochs)):
            order = rng.permutation(len(fit_y))
            for at in range(0, len(order), 128):
                rows = order[at:at + 128]
                a, w1, b1, w2 = fit_x[rows], *self.weights[:3]
                hidden = np.maximum(a @ w1 + b1, 0)
                error = (_sigmoid(hidden @ w2 + self.weights[3]) - fit_y[rows]) / len(rows)
                back = error[:, None] * w2 * (hidden > 0)
                slopes = [a.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2,
                          error.sum(keepdims=True)]
                step += 1
                for w, g, (m, v) in zip(self.weights, slopes, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        logits = self._logits(x[held])
        losses = [np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t).mean()
                  for t in np.geomspace(0.25, 8, 41)]
        self.temperature = float(np.geomspace(0.25, 8, 41)[int(np.argmin(losses))])

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.fitted:
            return np.full(len(x), self.constant)
        return _sigmoid(self._logits((x - self.centre) / self.scale) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def score_quality(docs: DataFrame, labels: DataFrame, teaches: Column | None = None,
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Probability that each row of ``docs`` (doc_id, text) is of good quality.

    ``labels`` (doc_id, quality 0 or 1) teach the network where ``teaches``, a
    condition on doc_id, holds. About ``training_rows`` labelled documents at
    most, chosen by a hash of their id, are used for fitting; word vectors come
    from all texts. Returns doc_id and score, one row per input row.

    NULL and blank texts are scored like any other. Labels that are NULL or
    for unknown documents are ignored; if a document has several, the lowest
    counts. Without labels of both kinds every score is the share of ones, or
    0.5 without labels.
    """
    shared_dir(docs.sparkSession)
    features = document_features(docs, word_vectors(docs)).checkpoint()
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    if teaches is not None:
        known = known.where(teaches)
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # The share is fixed before anything is collected, so the driver gets no more than that.
    share = min(1.0, training_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = (features.join(chosen, "doc_id").groupBy("doc_id", "quality").agg(F.first("features").alias("features"))
              .toPandas())
    sample = sample.iloc[np.argsort(mix64(sample["doc_id"].to_numpy(dtype=np.int64).view(np.uint64)))]
    x = np.array(sample["features"].tolist(), dtype=np.float64).reshape(len(sample), 2 * DIMENSIONS + 3)
    network = Network(x, sample["quality"].to_numpy(dtype=np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().astype(np.float64)
            scores = network.score(values.reshape(batch.num_rows, -1)) if batch.num_rows else values
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)],
                                             names=["doc_id", "score"])

    return features.mapInArrow(score, "doc_id long, score double")
