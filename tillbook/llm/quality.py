"""Text quality by the votes of the nearest labelled documents.

A text is a histogram of hashed byte triples, with two terms for repetition (a word
that follows itself, a run of five words that came before).  It is weighted by rarity and
projected on the main latent-semantic axes of the labelled sample.  Its cosine with every
labelled vector is computed exactly, in blocks, and the nearest ones vote with
weights that grow with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.sampling import sample_per_label
from tillbook.llm.words import run_hashes, word_hashes

TERMS, AXES, NEIGHBOURS, SHARPNESS = 2048, 64, 25, 12.0
# A repeated word counts as so many triples: about as many as the word itself has.
REPEAT_WEIGHT = 8


def term_counts(text: str | None) -> np.ndarray:
    """How often each term occurs in the whole text: the hashed byte triples, then the two kinds of repetition."""
    data = (text or "").encode()
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(TERMS + 2, dtype=np.float32)
    words = word_hashes(data)
    runs = run_hashes(words, list(range(5)))
    repeats = [np.count_nonzero(words[1:] == words[:-1]), len(runs) - len(np.unique(runs))]
    triples = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    counts = np.bincount((triples * np.uint32(0x27D4EB2F)) >> np.uint32(21), minlength=TERMS)
    return np.concatenate([counts, np.multiply(repeats, REPEAT_WEIGHT)]).astype(np.float32)


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Labelled vectors with what it takes to place a new text among them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Weighted share of good neighbours; without any term, the share of good labels; without any label, a half."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        counts = np.stack([term_counts(text) for text in texts])
        rows = _unit_rows(_unit_rows(np.sqrt(counts)) * self.weights @ self.axes)
        near = rows @ self.vectors.T
        most = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-near, most - 1, axis=1)[:, :most]
        votes = np.exp(SHARPNESS * np.take_along_axis(near, nearest, axis=1).astype(np.float64))
        scores = np.clip((votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1), 0, 1)
        return np.where(counts.any(axis=1), scores, self.labels.mean())


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", *,
          docs_per_label: int = 1500) -> QualityModel:
    """Fit on at most about ``docs_per_label`` labelled documents of each label (0 and 1).

    Rows without a label, or whose document is missing, are left out.  Without any other row, the model
    knows nothing and gives every text a half.  The driver holds the
    term counts of this sample only.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    sample = sample_per_label(labelled, "label", id_col, docs_per_label)

    @F.arrow_udf("binary")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([term_counts(text.as_py()).tobytes() for text in texts], pa.binary())

    # The sample's size is bounded, so it can be sent to all tasks.
    rows = (docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
            .select(F.col(id_col).alias("id"), "label", count(F.col(text_col)).alias("counts")).toArrow())
    if not rows.num_rows:
        return QualityModel(np.ones(TERMS + 2, np.float32), np.zeros((TERMS + 2, AXES), np.float32), np.zeros((0, AXES), np.float32), np.zeros(0))
    rows = rows.sort_by([("id", "ascending"), ("label", "ascending")])
    # One matrix, changed in place, keeps the driver's memory low.
    terms = np.empty((rows.num_rows, TERMS + 2), dtype=np.float32)
    for row, counts in enumerate(rows["counts"]):
        terms[row] = np.frombuffer(counts.as_buffer(), dtype=np.float32)
    weights = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32) + 1
    np.sqrt(terms, out=terms)
    terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-12)
    terms *= weights
    _, vectors = np.linalg.eigh(terms.T @ terms)
    axes = np.ascontiguousarray(vectors[:, ::-1][:, :AXES], dtype=np.float32)
    return QualityModel(weights, axes, _unit_rows(terms @ axes), rows["label"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for texts that resemble good ones.

    Only the text is used.  Null and empty texts resemble nothing and get the share of good
    labels in the sample, a half if there was no label at all.  A column named ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(texts.slice(at, 256).to_pylist()) for at in range(0, len(texts), 256)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]), pa.float64())

    return docs.withColumn(out_col, score(F.col(text_col)))
