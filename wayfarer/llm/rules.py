"""Quality rules whose cutoffs are certified to reject few good documents."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.batches import slices
from wayfarer.llm.staging import staged
from wayfarer.llm.words import WordHashes, runs_of
from wayfarer.sources.tables import read_table

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
#: What the rules judge: a share of the text, each cut into steps of 1/200 from 0 to 1.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "marks": "try_divide(n_marks, word_chars)",
    "repeats": "try_divide(n_repeat_words, n_words)",
}
STEPS = 200
#: Documents are judged by length: up to so many words, and beyond the last.
LENGTHS = [200, 1000]


def measure(text: str, hashes: WordHashes) -> list[int]:
    """The measures of one text, in the order of MEASURES. A word has no ASCII white space."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        windows, which, count = np.unique(runs_of(hashes.of(words), 3), return_inverse=True, return_counts=True)
        again = count[which] > 1
        if again.any():
            covered = np.zeros(len(words), bool)
            for i in range(3):
                covered[i : i + len(again)] |= again
            repeated = int(covered.sum())
    return [
        len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated, sum(map(str.isupper, text)), text.count("!") + text.count("?"),
    ]


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of every text; null and empty texts measure 0 throughout."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows in slices(batches, 4_000_000):
            found = [measure(t or "", hashes) for t in rows.column(1).to_pylist()]
            yield pa.record_batch([rows.column(0), *(pa.array(c, pa.int64()) for c in zip(*found))], ["doc_id", *MEASURES])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in ["doc_id", *MEASURES]))


def upper_bound(hits: int, n: int, risk: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a share of which `hits` of `n` were seen, wrong with chance `risk`."""
    if hits >= n:
        return 1.0

    def tail(p: float) -> float:
        terms = (lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p) for k in range(hits + 1))
        return sum(map(exp, terms))

    low, high = hits / n, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if tail(mid) > risk else (low, mid)
    return high


def certified_cutoff(good: list[int], bad: list[int], limit: float, risk: float) -> int | None:
    """The step from which a rule rejects, or None. `good` and `bad` count holdout documents by step.

    Cutoffs are tested in turn, from one that rejects the fewest downwards, until one may reject more than
    `limit` of the good documents; such a sequence needs no correction. Of those that hold, the one with the
    largest share of bad documents beyond its share of good ones, weighed tenfold, is taken.
    """
    n_good, n_bad = sum(good), sum(bad)
    best, found, hits, caught = 0.0, None, 0, 0
    for step in range(STEPS, 0, -1):
        hits, caught = hits + good[step], caught + bad[step]
        if not n_good or hits > limit * n_good or upper_bound(hits, n_good, risk) > limit:
            break
        gain = caught / max(1, n_bad) - 10 * hits / n_good
        if gain > best:
            best, found = gain, step
    return found


def _stratum() -> Column:
    return sum(((F.col("n_words") > n).cast("int") for n in LENGTHS), F.lit(0))


def _step(value: Column) -> Column:
    return F.coalesce(F.floor(F.least(value, F.lit(1.0)) * STEPS), F.lit(0)).cast("int")


def certified_rules(measures: DataFrame, labels: DataFrame, limit: float = 0.05, risk: float = 0.05) -> dict[tuple[str, int], int]:
    """Cutoffs by rule and length class from all labelled documents.

    With probability 1 - `risk` the rules together reject at most `limit` of the good documents of each class.
    The limit is shared evenly among the rules, the risk among all rules and classes. A class with too few
    labels gets no cutoff.
    """
    known = measures.join(labels.select("doc_id", "quality").dropna(), "doc_id")
    steps = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), _step(F.expr(value)).alias("step")) for name, value in RULES.items())))
    counts = known.select(_stratum().alias("stratum"), "quality", steps.alias("at")).groupBy("stratum", "quality", "at.rule", "at.step").count()
    table: dict[tuple[str, int], tuple[list[int], list[int]]] = {}
    for row in counts.collect():  # rules x classes x steps x 2 rows at most
        good, bad = table.setdefault((row["rule"], row["stratum"]), ([0] * (STEPS + 1), [0] * (STEPS + 1)))
        (good if row["quality"] else bad)[row["step"]] += row["count"]
    share = risk / (len(RULES) * (len(LENGTHS) + 1))
    cutoffs = {key: certified_cutoff(*counts, limit / len(RULES), share) for key, counts in table.items()}
    return {key: step for key, step in cutoffs.items() if step is not None}


def apply_rules(measures: DataFrame, cutoffs: dict[tuple[str, int], int]) -> DataFrame:
    """Adds base_failed (under 50 words, or more than half of them repeated) and kept."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rejected = F.lit(False)
    for (rule, stratum), step in cutoffs.items():
        rejected = rejected | ((_stratum() == stratum) & (_step(F.expr(RULES[rule])) >= step))
    return measures.withColumns({"base_failed": base, "kept": ~base & ~rejected})


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    measures = staged(measure_texts(read_table(spark, tables_dir, "documents")), "measures")
    return apply_rules(measures, certified_rules(measures, read_table(spark, tables_dir, "labels")))
