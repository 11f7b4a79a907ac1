"""Document quality from a chain model that labels every line good or bad."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.batches import slices
from wayfarer.llm.crf import ChainField, chains
from wayfarer.llm.labels import fold, training_sample
from wayfarer.sources.tables import read_table

#: Lines in one chain; longer documents make several.
CHAIN = 64
#: Bytes counted in each line: capitals, digits, symbols of markup and money, bars, exclamation and question marks.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>{}[]=_~^\\/@", b"|", b"!?"]
_IN_CLASS = np.array([[b in c for b in range(256)] for c in BYTE_CLASSES])


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line with a word, and the number of such lines of each text.

    A line has the shares of the byte classes, of words that repeat the word before and of long words,
    its length, a constant, and the mean of these over the lines next to it.
    """
    lines, sizes, rows = [], [], []
    for text in texts:
        before = len(lines)
        for line in text.encode("utf-8", "replace").split(b"\n"):
            words = line.split()
            if words:
                lines.append(line)
                rows.append((sum(map(eq, words, words[1:])) / len(words), min(len(line) / len(words), 40) / 10, np.log(len(words)) / 5))
        sizes.append(len(lines) - before)
    count = np.array(sizes, np.int64)
    if not lines:
        return np.zeros((0, 17)), np.zeros(0), count
    length = np.array([len(x) for x in lines])
    starts = np.cumsum(length) - length
    data = np.frombuffer(b"".join(lines), np.uint8)
    shares = [np.sqrt(np.add.reduceat(c[data], starts, dtype=np.int64) / length) for c in _IN_CLASS]
    own = np.column_stack([*shares, np.array(rows)])
    last = np.cumsum(count[count > 0]) - 1
    above, below = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    above[np.concatenate([[0], last[:-1] + 1])] = own[np.concatenate([[0], last[:-1] + 1])]
    below[last] = own[last]
    return np.column_stack([own, (above + below) / 2, np.ones(len(own))]), length.astype(float), count


@dataclass
class QualityModel:
    """The line model and the line (slope, offset) that turns a document's mean log-odds into its score."""

    lines: ChainField
    slope: float
    offset: float

    @staticmethod
    def _evidence(field: ChainField, texts: list[str]) -> np.ndarray:
        """Log-odds of the length-weighted mean of the lines' marginals; even where a text has no words."""
        features, length, sizes = line_features(texts)
        good = field.marginals(features, chains(sizes, CHAIN)) * length
        upto = np.concatenate([[0], np.cumsum(sizes)])
        total, weight = (np.diff(np.concatenate([[0.0], np.cumsum(x)])[upto]) for x in (good, length))
        mean = np.clip(np.where(weight > 0, total / np.maximum(weight, 1), 0.5), 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray) -> QualityModel:
        """Every line first takes its document's label; the documents' scores are then set by logistic regression."""
        features, _, sizes = line_features(texts)
        field = ChainField.fit(features, chains(sizes, CHAIN), np.repeat(labels, sizes))
        x, theta = cls._evidence(field, texts), np.array([1.0, 0.0])
        design = np.column_stack([x, np.ones(len(x))])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
            hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.1
            theta = theta + np.linalg.solve(hessian, design.T @ (labels - p) - 0.1 * (theta - [1.0, 0.0]))
        return cls(field, *map(float, theta))

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self._evidence(self.lines, texts) + self.offset, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 2000) -> QualityModel:
    """Learns from at most `most` documents of each label; a table without labels gives a model of even scores."""
    sample = training_sample(docs, labels, "quality", 4, 2, most)
    return QualityModel.fit(sample["text"].tolist(), sample["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of `docs` and `quality_score`, the probability that a document is good.

    Null, empty and blank texts have no lines and get the score of even evidence; repeated rows are scored
    each for itself; a column named quality_score is replaced; an empty table gives no row.
    """
    docs = docs.drop("quality_score")
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in slices(batches, 4_000_000):
            found = shared.value.scores([t or "" for t in run.column(at).to_pylist()])
            yield pa.RecordBatch.from_arrays([*run.columns, pa.array(found, pa.float64())], [*run.schema.names, "quality_score"])

    schema = docs.select("*", F.lit(0.0).alias("quality_score")).schema
    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its fold was held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )
