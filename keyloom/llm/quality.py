"""Text quality by attention over passages.

A document label says nothing about which part of a text earned it.  Every
passage is therefore encoded by itself; a small network learns from document
labels alone how much each passage counts (gated attention) and scores the
weighted mean of the passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import bounded_broadcast

#: Words in a passage.
PASSAGE_WORDS = 100
#: Classes of bytes whose pairs are counted; all other bytes are class 0.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b".", b",;:", b"!?", b"'\"`", b"()[]{}<>",
    b"|/\\_-", b"#$%&*+=@^~", bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100)),
]
CLASS_OF = np.zeros(256, dtype=np.int64)
for number, members in enumerate(BYTE_CLASSES, start=1):
    CLASS_OF[list(members)] = number
CLASSES = len(BYTE_CLASSES) + 1
#: Pairs of byte classes; distinct words, repeated neighbours, mean length, size; one constant.
FEATURES = CLASSES * CLASSES + 5


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features per passage of the whole text; at least one row."""
    words = (text or "").split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), dtype=np.float32)
    out[:, -1] = 1
    for row, start in zip(out, range(0, len(words), PASSAGE_WORDS)):
        part = words[start : start + PASSAGE_WORDS]
        classes = CLASS_OF[np.frombuffer(" ".join(part).encode("utf-8", "replace"), dtype=np.uint8)]
        pairs = np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=CLASSES * CLASSES)
        row[: CLASSES * CLASSES] = np.sqrt(pairs / max(1, len(classes) - 1))
        row[-5:-1] = (
            len(set(part)) / len(part),
            sum(map(eq, part, part[1:])) / len(part),
            min(len(classes) / len(part), 50) / 10,
            len(part) / PASSAGE_WORDS,
        )
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder, the two attention gates and the scorer."""

    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages begin at ``starts``."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(passages)))
        hidden = np.tanh(passages @ w["encode"])
        gate, value = sigmoid(hidden @ w["gate"]), np.tanh(hidden @ w["value"])
        logits = (gate * value) @ w["attend"]
        raised = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        attention = raised / np.repeat(np.add.reduceat(raised, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts, axis=0)
        score = sigmoid(pooled @ w["score"] + w["bias"])
        return {"sizes": sizes, "hidden": hidden, "gate": gate, "value": value, "attention": attention, "pooled": pooled, "score": score}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, at = self.weights, self.forward(passages, starts)
        error = (at["score"] - labels) / len(labels)
        pooled = np.repeat(error[:, None] * w["score"], at["sizes"], axis=0)
        hidden, attention = at["hidden"], at["attention"]
        wanted = (pooled * hidden).sum(axis=1)
        logits = attention * (wanted - np.repeat(np.add.reduceat(attention * wanted, starts), at["sizes"]))
        both = logits[:, None] * w["attend"]
        gate, value = both * at["value"] * at["gate"] * (1 - at["gate"]), both * at["gate"] * (1 - at["value"] ** 2)
        inner = (attention[:, None] * pooled + gate @ w["gate"].T + value @ w["value"].T) * (1 - hidden**2)
        return {
            "encode": passages.T @ inner,
            "gate": hidden.T @ gate,
            "value": hidden.T @ value,
            "attend": (at["gate"] * at["value"]).T @ logits,
            "score": at["pooled"].T @ error,
            "bias": error.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, width: int = 24, epochs: int = 40, seed: int = 0) -> AttentionModel:
    """Train on one array of passages per document, by Adam."""
    random = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, width), "gate": (width, width), "value": (width, width), "attend": (width,), "score": (width,), "bias": (1,)}
    model = AttentionModel({k: random.normal(0, 0.2, shape) * (k != "bias") for k, shape in shapes.items()})
    mean = {k: np.zeros(shape) for k, shape in shapes.items()}
    spread = {k: np.zeros(shape) for k, shape in shapes.items()}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            if not len(batch):
                continue
            step += 1
            starts = np.cumsum([0, *(len(bags[i]) for i in batch[:-1])])
            grads = model.gradients(np.concatenate([bags[i] for i in batch]), starts, labels[batch])
            for k, grad in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                spread[k] = 0.999 * spread[k] + 0.001 * grad**2
                rate = 0.01 * (1 - epoch / epochs)
                model.weights[k] = model.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> AttentionModel:
    """A model from about ``rows`` labelled documents, chosen by a hash of
    their id.  ``labels(doc_id, quality)`` holds 0 or 1; rows with a null are
    left out, and of several labels for a document the higher counts."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    part = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoded = [encode_passages(text).astype(np.float16).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "passages": encoded})

    sample = docs.select("doc_id", "text").join(bounded_broadcast(chosen), "doc_id")
    rows_read = sample.mapInPandas(encode, "doc_id long, quality int, passages binary").toPandas().sort_values(["doc_id", "passages"])
    bags = [np.frombuffer(x, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32) for x in rows_read["passages"]]
    return fit(bags, rows_read["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1, of their whole text.  A
    null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(texts), 256):
            bags = [encode_passages(text) for text in texts.iloc[start : start + 256]]
            starts = np.cumsum([0, *map(len, bags[:-1])])
            out.append(model.forward(np.concatenate(bags), starts)["score"])
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return docs.withColumn("quality_score", score("text"))
