"""Toxic spans and document scores from a chain model over words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.batches import slices
from wayfarer.llm.crf import ChainField, chains
from wayfarer.llm.labels import fold, training_sample
from wayfarer.sources.tables import read_table

#: Words in one chain; longer documents make several.
CHAIN = 64
#: Marginals below this are background and don't add up over a long document.
BACKGROUND = 0.2
#: Stems with smaller log-odds tell nothing.
LEAST_ODDS = 2.5
_EDGES = re.compile(r"^\W+|\W+$")


def stems(word: str) -> list[str]:
    """What a word is known by: itself, and its first four to six letters."""
    word = _EDGES.sub("", word.lower())
    return [f"{word}."] + [word[:n] for n in (4, 5, 6) if len(word) >= n] if word else []


class Telling(dict):
    """How much more often the stems of a word occur in toxic documents, as log-odds; kept by word."""

    def __init__(self, stem_odds: dict[str, float]) -> None:
        super().__init__()
        self.stem_odds = stem_odds

    def __missing__(self, word: str) -> float:
        found = max((self.stem_odds.get(s, 0.0) for s in stems(word)), default=0.0)
        if len(self) < 500_000:
            self[word] = found
        return found


def _features(odds: np.ndarray) -> np.ndarray:
    """Features of each word: its own log-odds, also beyond two marks, its neighbours', and a constant."""
    around = np.zeros(len(odds))
    around[1:] += odds[:-1]
    around[:-1] += odds[1:]
    return np.column_stack([odds, np.maximum(odds - 3, 0), np.maximum(odds - 4.5, 0), around / 2, np.ones(len(odds))])


@dataclass
class ToxicityModel:
    """Log-odds of telling stems, and the chain model over words."""

    stem_odds: dict[str, float]
    words: ChainField

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray) -> ToxicityModel:
        """Learns from document labels: the most telling words of toxic documents count as labelled toxic.

        A document's words are rated by the other documents only, so that a word seen once tells nothing.
        """
        known = [text.split() for text in texts]
        stems_of = {w: frozenset(stems(w)) for w in frozenset().union(*known)}
        toxic, clean = Counter(), Counter()
        for words, label in zip(known, labels):
            (toxic if label else clean).update(frozenset().union(*map(stems_of.__getitem__, set(words))))
        n_toxic, n_clean = int(labels.sum()), int(len(labels) - labels.sum())

        def odds(stem: str, own_toxic: int = 0, own_clean: int = 0) -> float:
            in_toxic, in_clean = toxic[stem] - own_toxic, max(0, clean[stem] - own_clean)
            found = log(in_toxic / n_toxic) - log((in_clean + 2) / (n_clean + 2)) if in_toxic > 0 else 0.0
            return found if found >= LEAST_ODDS else 0.0

        # A document adds one to each of its stems, so what it must not see of itself depends on its label only.
        rated = [
            {w: max((odds(s, label, 1 - label) for s in found), default=0.0) for w, found in stems_of.items()} for label in (0, 1)
        ]
        rows, marks, sizes = [], [], []
        for words, label in zip(known, labels):
            own = np.fromiter(map(rated[int(label)].__getitem__, words), np.float64, len(words))
            if own.any():
                rows.append(own)
                marks.append((own >= max(3.0, own.max() - 1.5)) * float(label))
                sizes.append(len(own))
        telling = {s: v for s in toxic if toxic[s] > 1 and (v := odds(s)) > 0}
        if not rows:
            return cls(telling, ChainField(np.array([0.0, 0, 0, 0, -5])))
        rows_of = chains(np.array(sizes), CHAIN)
        features = np.concatenate([_features(r) for r in rows])
        rows_of = rows_of[(np.where(rows_of >= 0, features[rows_of, 0], 0) > 0).any(axis=1)]
        return cls(telling, ChainField.fit(features, rows_of, np.concatenate(marks), steps=80, rate=0.2))

    def tag(self, texts: list[str], telling: Telling) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Score and toxic spans (first and last character, exclusive) of each text.

        Chains without a telling word only differ in length, so one of each length is worked out.
        """
        words = [text.split() for text in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        odds = np.fromiter((v for w in words for v in map(telling.__getitem__, w)), np.float64, sizes.sum())
        rows = chains(sizes, CHAIN)
        live = rows >= 0
        plain = ~((odds[rows] > 0) & live).any(axis=1)
        first = np.unique(np.where(plain, live.sum(axis=1), -1 - np.arange(len(rows))), return_index=True)[1]
        p = self.words.marginals(_features(odds), rows[first])
        lengths = dict(zip(live[first].sum(axis=1)[plain[first]].tolist(), first[plain[first]].tolist()))
        for n, chain in lengths.items():
            alike = plain & (live.sum(axis=1) == n)
            p[rows[alike, :n]] = p[rows[chain, :n]]
        end = 0
        for text, n in zip(texts, sizes):
            own, end = p[end : end + n], end + n
            score = 1 - np.prod(1 - own[own >= BACKGROUND]) if n else 0.0
            yield float(score), _spans(text, own >= 0.5) if (own >= 0.5).any() else []


def _spans(text: str, toxic: np.ndarray) -> list[tuple[int, int]]:
    """Runs of toxic words as character offsets."""
    spans: list[tuple[int, int]] = []
    before = False
    for word, hit in zip(re.finditer(r"\S+", text), toxic):
        if hit:
            spans[-1:] = [(spans[-1][0], word.end())] if before else [*spans[-1:], (word.start(), word.end())]
        before = bool(hit)
    return spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 1500) -> ToxicityModel:
    """Learns from at most `most` documents of each label."""
    sample = training_sample(docs, labels, "toxic", 3, 1, most)
    return ToxicityModel.fit(sample["text"].tolist(), sample["label"].to_numpy(np.float64))


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and `spans`, the offsets of its toxic runs of words.

    Null, empty and blank texts score 0 without spans; repeated rows are scored each for itself; other
    columns are ignored; an empty table gives no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("first", pa.int32()), ("end", pa.int32())])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = Telling(shared.value.stem_odds)
        for run in slices(batches, 2_000_000):
            scores, spans = zip(*shared.value.tag([t or "" for t in run.column(1).to_pylist()], telling))
            found = [[{"first": a, "end": b} for a, b in s] for s in spans]
            yield pa.record_batch([run.column(0), pa.array(scores, pa.float64()), pa.array(found, pa.list_(span))], ["doc_id", "score", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(tag, "doc_id long, score double, spans array<struct<first:int,end:int>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its fold was held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    tagged = tag_toxicity(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return tagged.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"),
    )
