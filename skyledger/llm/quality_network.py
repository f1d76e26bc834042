"""Document quality from a small byte-level convolutional network.

Filters of eight bytes slide over the whole document, half a filter at a
time.  Each filter's strongest response is taken per stretch of text and
over the document; a small layer turns these into one probability.  The
network is fitted on a bounded sample of labelled documents and then applied
where the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.samples import bounded_sample, held_out

#: Most documents that each label is learned from.
TEXTS_PER_LABEL = 1000

HALF = 4  # bytes; a filter spans two halves
STRETCH = 16  # windows, 64 bytes
CHANNELS, FILTERS, HIDDEN = 4, 32, 16
EPOCHS, BATCH, RATE = 14, 32, 4e-3


def blocks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in rows of ``HALF``, each text padded with
    zeros to whole stretches, and the number of stretches of each."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    size = HALF * STRETCH
    stretches = np.array([max(1, -(-len(r) // size)) for r in raw])
    joined = b"".join(r.ljust(n * size, b"\0") for r, n in zip(raw, stretches.tolist()))
    return np.frombuffer(joined, np.uint8).reshape(-1, HALF), stretches


class QualityNetwork:
    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        make = lambda *shape, of=1.0: (draw(size=shape) * of).astype(np.float32)
        self.p = {
            "bytes": make(256, CHANNELS, of=0.5),
            "left": make(HALF * CHANNELS, FILTERS, of=0.25),
            "right": make(HALF * CHANNELS, FILTERS, of=0.25),
            "bias": make(FILTERS, of=0.0),
            "hidden": make(2 * FILTERS, HIDDEN, of=0.15),
            "hidden_bias": make(HIDDEN, of=0.0),
            "out": make(HIDDEN, of=0.3),
            "out_bias": make(1, of=0.0),
        }

    def _responses(self, rows: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes as the filters see them, those of each window's right half,
        and the filters' responses.  The last window of a text has no right half."""
        seen = self.p["bytes"][rows].reshape(len(rows), -1)
        right = np.roll(seen, -1, axis=0)
        right[np.cumsum(stretches) * STRETCH - 1] = 0
        return seen, right, seen @ self.p["left"] + right @ self.p["right"] + self.p["bias"]

    def _pooled(self, response: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response by stretch, and by document their mean and maximum."""
        strongest = response.reshape(-1, STRETCH, FILTERS).max(1)
        first = np.cumsum(stretches) - stretches
        top = np.maximum.reduceat(strongest, first)
        mean = np.add.reduceat(strongest, first) / stretches[:, None].astype(np.float32)
        return strongest, mean, top

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(0, pooled @ self.p["hidden"] + self.p["hidden_bias"])
        logit = hidden @ self.p["out"] + self.p["out_bias"]
        return hidden, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for each text."""
        rows, stretches = blocks(texts)
        pooled, at = [], 0
        ends = np.cumsum(stretches)
        while at < len(texts):  # about a megabyte of text at once
            before = int(ends[at] - stretches[at])
            to = max(at + 1, int(np.searchsorted(ends, before + 16_000, side="right")))
            part = rows[before * STRETCH : int(ends[to - 1]) * STRETCH]
            _, mean, top = self._pooled(self._responses(part, stretches[at:to])[2], stretches[at:to])
            pooled.append(np.hstack([mean, top]))
            at = to
        return self._head(np.vstack(pooled))[1].astype(float) if pooled else np.empty(0)

    def _gradients(self, texts: list[str], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        rows, stretches = blocks(texts)
        seen, right, response = self._responses(rows, stretches)
        strongest, mean, top = self._pooled(response, stretches)
        pooled = np.hstack([mean, top])
        hidden, probability = self._head(pooled)
        g = {}
        error = ((probability - labels) * weight).astype(np.float32)
        g["out"], g["out_bias"] = hidden.T @ error, error.sum(keepdims=True)
        to_hidden = error[:, None] * p["out"] * (hidden > 0)
        g["hidden"], g["hidden_bias"] = pooled.T @ to_hidden, to_hidden.sum(0)
        to_pooled = to_hidden @ p["hidden"].T
        # Back to the stretches: all share in the mean, the strongest in the maximum.
        of = np.repeat(np.arange(len(texts)), stretches)
        to_strongest = (to_pooled[:, :FILTERS] / stretches[:, None])[of]
        to_strongest += np.where(strongest == top[of], to_pooled[of, FILTERS:], 0)
        # Back to the one window of each stretch that was strongest.
        window = response.reshape(-1, STRETCH, FILTERS).argmax(1) + np.arange(len(of))[:, None] * STRETCH
        to_response = np.zeros_like(response)
        to_response[window, np.arange(FILTERS)] = to_strongest
        g["left"], g["bias"] = seen.T @ to_response, to_response.sum(0)
        g["right"] = right.T @ to_response
        to_right = to_response @ p["right"].T
        to_right[np.cumsum(stretches) * STRETCH - 1] = 0
        to_seen = to_response @ p["left"].T + np.roll(to_right, 1, axis=0)
        to_seen, flat = to_seen.reshape(-1, CHANNELS), rows.ravel()
        g["bytes"] = np.stack([np.bincount(flat, to_seen[:, c], 256) for c in range(CHANNELS)], 1)
        return g

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 11) -> QualityNetwork:
        """Adam over shuffled batches; both labels weigh the same in all."""
        labels = labels.astype(np.float32)
        share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * len(labels)
        shuffled = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        step, steps = 0, EPOCHS * -(-len(texts) // BATCH)
        for _ in range(EPOCHS):
            order = shuffled.permutation(len(texts))
            for low in range(0, len(order), BATCH):
                k = order[low : low + BATCH]
                found = self._gradients([texts[i] for i in k], labels[k], share[k] / len(k))
                step += 1
                rate = RATE * (1 - step / (steps + 1))
                for name, grad in found.items():
                    first[name] = 0.9 * first[name] + 0.1 * grad
                    second[name] = 0.99 * second[name] + 0.01 * grad**2
                    ahead = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
                    self.p[name] = (self.p[name] - rate * ahead).astype(np.float32)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> QualityNetwork:
    """Fit on the texts of at most about ``per_label`` documents with each
    ``quality`` in ``labels`` (``doc_id``, ``quality``), none held out.
    Without labels the network stays as it was drawn."""
    chosen = bounded_sample(labels.select("doc_id", "quality").filter(~held_out()), "quality", per_label)
    rows = docs.select("doc_id", "text").filter(~held_out()).join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    network = QualityNetwork()
    return network.fit([r.text or "" for r in rows], np.array([r.quality for r in rows])) if rows else network


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for label 1) and ``predicted``
    added.  A null text is scored as an empty one.  Columns of these names
    are replaced; equal texts get equal scores."""
    kept = docs.select(*[c for c in docs.columns if c not in ("score", "predicted")])
    schema = StructType(list(kept.schema.fields)).add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                found = network.score(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], schema.names)

    return kept.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; ``held_out`` marks those that
    the network did not learn from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    network = learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    texts = docs.select("doc_id", held_out().alias("held_out"), "text")
    return score_quality(texts, network).drop("text")
