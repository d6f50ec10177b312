"""Quality classifier: a document judged by the passages that matter.

Every passage of a text is encoded by the make-up of its characters and words. A
small network learns from labels of whole documents which passages to attend to
(gated attention over a bag of instances), and scores their weighted sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landledger.llm.labels import Fold, labelled_sample
from landledger.llm.text_arrays import PIECE_BYTES, span_hashes, text_pieces

PASSAGE_BYTES = 512
#: The model is fitted on at most so many labelled documents, picked by a hash of their id.
SAMPLE_DOCUMENTS = 12_000
THRESHOLD = 0.3
FOLD = Fold(parts=5, rest=0)
HIDDEN, GATES = 16, 8

#: Kinds of bytes whose shares describe a passage; all others are letters outside ASCII.
BYTE_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,", "!?",
              "|/\\", "#$%&*@^~+=_<>", ":;'\"()[]{}-`"]
_KIND = np.full(256, len(BYTE_KINDS), np.int64)
for _number, _kind in enumerate(BYTE_KINDS):
    _KIND[[ord(c) for c in _kind]] = _number


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of the texts, and each text's first passage. A text has at least one.

    A long text that comes alone is read in stretches, so its features take little room.
    """
    if len(offsets) == 2 and len(data) > PIECE_BYTES:
        stretches = [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
        features = np.concatenate([_features(x, np.array([0, len(x)]), np.array([len(data)]))[0] for x in stretches])
        return features, np.array([0, len(features)])
    return _features(data, offsets, np.diff(offsets))


def _features(data: np.ndarray, offsets: np.ndarray, text_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.append(0, np.cumsum(counts))
    within = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    passage = np.repeat(first[:-1], sizes) + within // PASSAGE_BYTES
    total, width = int(first[-1]), len(BYTE_KINDS) + 1
    kind = _KIND[data]
    shares = np.bincount(passage * width + kind, minlength=total * width).reshape(total, width).astype(np.float64)
    length = np.maximum(1, shares.sum(1))
    blank = (kind == 3) | (kind == 4)
    starts = ~blank & (np.append(True, blank[:-1])[:len(data)] | (within == 0))
    twice = np.append(False, data[1:] == data[:-1])[:len(data)] & (within > 0)
    begins = np.flatnonzero(starts)
    ends = np.append(np.flatnonzero(blank | (within == 0)), len(data))
    hashes, text = span_hashes(data, begins, ends[np.searchsorted(ends, begins, "right")]), np.searchsorted(offsets, begins, "right")
    same = begins[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]
    after = np.append(0, kind[:-1])[:len(data)] * (within > 0)
    more = [np.bincount(passage[x], minlength=total) for x in (begins, twice, (kind != after) & ~blank & (after != 3), same)]
    shares /= length[:, None]
    extra = [*(x / length for x in more[:3]), more[3] / np.maximum(1, more[0]), np.log1p(length), np.repeat(np.log1p(text_sizes), counts)]
    return np.column_stack([shares, *extra]).astype(np.float32), first


@dataclass
class AttentionModel:
    """Weights of the network, and the mean and spread of each feature."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each bag of passages."""
        return _forward(self.weights, (features - self.mean) / self.spread, first)["p"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    counts = np.diff(first)
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, s = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-h @ w["gate"]))
    e = (t * s) @ w["weigh"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, first[:-1]), counts))
    a = e / np.repeat(np.add.reduceat(e, first[:-1]), counts)
    z = np.add.reduceat(a[:, None] * h, first[:-1])
    p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out_bias"], -30, 30)))
    return {"h": h, "t": t, "s": s, "a": a, "z": z, "p": p}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    f = _forward(w, x, first)
    counts, (h, t, s, a) = np.diff(first), (f[k] for k in "htsa")
    error = (f["p"] - labels) / len(labels)
    dz = np.repeat(error[:, None] * w["out"], counts, axis=0)
    da = (dz * h).sum(1)
    de = a * (da - np.repeat(np.add.reduceat(a * da, first[:-1]), counts))
    both = de[:, None] * w["weigh"]
    dt, ds = both * s * (1 - t * t), both * t * s * (1 - s)
    dh = (a[:, None] * dz + dt @ w["attend"].T + ds @ w["gate"].T) * (1 - h * h)
    return {"encode": x.T @ dh, "encode_bias": dh.sum(0), "attend": h.T @ dt, "gate": h.T @ ds,
            "weigh": (t * s).T @ de, "out": f["z"].T @ error, "out_bias": error.sum()}


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 128, seed: int = 7) -> AttentionModel:
    """Trains on bags of passages with one label each, by Adam. The same input gives the same model."""
    mean, spread = features.mean(0), features.std(0) + 1e-3
    x, random = (features - mean) / spread, np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "attend": (HIDDEN, GATES), "gate": (HIDDEN, GATES),
              "weigh": (GATES,), "out": (HIDDEN,), "out_bias": ()}
    w = {k: random.normal(0, 0.3, shape) * (not k.endswith("bias")) for k, shape in shapes.items()}
    moments = {k: [np.zeros(shape), np.zeros(shape)] for k, shape in shapes.items()}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            bags = order[at:at + batch]
            counts = first[bags + 1] - first[bags]
            begins = np.append(0, np.cumsum(counts))
            rows = np.arange(begins[-1]) + np.repeat(first[bags] - begins[:-1], counts)
            step += 1
            for k, g in _gradients(w, x[rows], begins, labels[bags]).items():
                g = g + 1e-4 * w[k]
                m, v = moments[k] = [0.9 * moments[k][0] + 0.1 * g, 0.999 * moments[k][1] + 0.001 * g * g]
                rate = 0.01 * (1 - epoch / epochs) + 0.0005
                w[k] = w[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return AttentionModel(mean, spread, w)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel | None:
    """Fits the model on labels.quality; None if the labels don't hold both classes."""
    rows = labelled_sample(docs, labels, "quality", FOLD, sample).select(
        "text", "label", F.xxhash64("doc_id", "text").alias("place"))

    def encoded(batches):
        for batch in batches:
            at = 0
            for _, data, offsets in text_pieces(batch.column(0)):
                features, first = passages(data, offsets)
                bags = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bags, pa.binary()), *(batch.column(k).slice(at, len(bags)) for k in (1, 2))], ["bag", "label", "place"])
                at += len(bags)

    found = rows.mapInArrow(encoded, "bag binary, label double, place long").orderBy("place", "label").toArrow()
    labels_, bags = found["label"].to_numpy(), found["bag"].to_pylist()
    if len(np.unique(labels_)) < 2:
        return None
    width = passages(np.zeros(1, np.uint8), np.array([0, 1]))[0].shape[1]
    arrays = [np.frombuffer(x, np.float32).reshape(-1, width) for x in bags]
    return fit(np.concatenate(arrays), np.append(0, np.cumsum([len(x) for x in arrays])), labels_)


def scorer(model: AttentionModel | None):
    """A function of a text column giving the chance that the document is good.

    Null and empty texts are one passage without characters. Without a model
    every text scores 1, so that nothing is rejected.
    """
    def score(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.ones(len(texts)))
        scores = [model.score(*passages(data, offsets)) for _, data, offsets in text_pieces(texts)]
        return pa.array(np.concatenate(scores or [np.zeros(0)]))

    return F.arrow_udf(score, "double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject, with all their columns.

    A null text counts as empty. Every row is judged by its text alone, so repeated rows stay or go together.
    """
    return docs.where(scorer(train(docs, labels))(docs["text"]) >= THRESHOLD)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, from a model that never saw the held-out labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    score = scorer(train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    scored = docs.select("doc_id", FOLD.holds_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
