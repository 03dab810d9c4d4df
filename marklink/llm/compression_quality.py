"""A quality classifier that compresses each text with two dictionaries.

One Zstandard dictionary is built from texts labelled good, one from texts
labelled bad. A text compresses better with the dictionary of its own kind; the
normalised difference of the two sizes, with the text's own compressibility
(repetitive text is small under either), is calibrated to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.session import checkpoint_dir

#: Labelled rows that a model is fitted on.
SAMPLE_ROWS = 6000
#: Texts of each kind for its dictionary; the rest of the sample serves for calibration.
DICTIONARY_TEXTS, DICTIONARY_BYTES = 500, 112_640
#: Texts are cut into pieces of this many bytes to build a dictionary, so that no long text outweighs the others' patterns.
PIECE = 2048
LEVEL = 3


def _dictionary(texts: list[bytes]):
    import zstandard
    try:
        pieces = [t[at:at + PIECE] for t in texts for at in range(0, len(t), PIECE)]
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few samples to select from: use them as they are
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


@dataclass
class CompressionModel:
    """Dictionaries of good and bad text, and the weights that turn compressed sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def _compressors(self):
        import zstandard
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            yield zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Normalised size difference, log compression ratio and 1 for each text."""
        good, bad = self._compressors()
        sizes = np.array([(len(t), len(good.compress(t)), len(bad.compress(t))) for t in texts], float).reshape(-1, 3)
        return np.column_stack([(sizes[:, 2] - sizes[:, 1]) / sizes[:, 1:].max(axis=1, initial=1),
                                np.log((sizes[:, 0] + 20) / (sizes[:, 1:].min(axis=1) + 20)), np.ones(len(sizes))])

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))


def _calibrate(x: np.ndarray, good: np.ndarray, steps: int = 50, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method on scaled columns."""
    scale = np.where(x.std(axis=0) > 1e-9, x.std(axis=0), 1)
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (good - p) - ridge * w)
    return w / scale


def fit(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> CompressionModel:
    """Fit a model on at most ``rows`` labelled texts, those with the smallest hashes of their ids.

    ``documents`` holds ``doc_id, text`` and ``labels`` holds ``doc_id, quality`` (1 good, 0 bad; others are
    ignored). Texts of any length count whole; only those for the dictionaries reach the driver. Without both
    kinds of label, every text gets the share of good labels, or a half without any.
    """
    checkpoint_dir(documents.sparkSession)
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = documents.select("doc_id", "text").where("text <> ''").join(F.broadcast(chosen), "doc_id") \
        .groupBy("doc_id", "quality").agg(F.min("text").alias("text")).checkpoint()
    ids: tuple[list, list] = ([], [])
    for r in sample.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        ids[r["quality"]].append(r["doc_id"])
    if not all(ids):
        share = len(ids[1]) / max(map(len, ids)) if any(ids) else 0.5
        return CompressionModel(b" ", b" ", (0.0, 0.0, math.log((share + 1e-3) / (1 - share + 1e-3))))
    own = [x for kind in ids for x in kind[:min(DICTIONARY_TEXTS, (len(kind) + 1) // 2)]]
    kinds: tuple[list[bytes], list[bytes]] = ([], [])
    for r in sample.where(F.col("doc_id").isin(own)).orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        kinds[r["quality"]].append(r["text"].encode())
    model = CompressionModel(_dictionary(kinds[1]), _dictionary(kinds[0]), (0.0, 0.0, 0.0))

    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        return pa.array(list(model.features([t.as_py().encode() for t in text])), pa.list_(pa.float64()))

    rest = sample.where(~F.col("doc_id").isin(own))
    rated = (sample if rest.isEmpty() else rest).select("doc_id", "quality", features("text").alias("x")) \
        .orderBy("doc_id", "quality").collect()
    w = _calibrate(np.array([r["x"] for r in rated]), np.array([r["quality"] for r in rated], float))
    return CompressionModel(model.good, model.bad, tuple(map(float, w)))


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id, score`` of every document row: the probability that its whole text is good.

    ``documents`` holds ``doc_id, text``; other columns are ignored. A null text is scored as an empty one.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for at in range(0, len(text), 256):
            out.append(model.score([(t.as_py() or "").encode() for t in text[at:at + 256]]))
        return pa.array(np.concatenate(out), pa.float64())

    return documents.select("doc_id", score.asNondeterministic()("text").alias("score"))
