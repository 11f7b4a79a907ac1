"""The chain model against all labelings of short chains, and the text measures against plain counts."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from wayfarer.llm.crf import ChainField, chains
from wayfarer.llm.rules import measure, measure_texts
from wayfarer.llm.words import WordHashes


def labelings(odds, moves):
    """Every labeling of a chain with its share of the total weight."""
    found = {}
    for labels in itertools.product((0, 1), repeat=len(odds)):
        score = sum(o for o, y in zip(odds, labels) if y) + sum(moves[a][b] for a, b in itertools.pairwise(labels))
        found[labels] = np.exp(score)
    total = sum(found.values())
    return {labels: weight / total for labels, weight in found.items()}


def test_marginals_match_all_labelings():
    rng = np.random.default_rng(3)
    sizes = np.array([1, 5, 0, 4, 7])  # the last is cut into chains of five and two
    features = rng.normal(size=(sizes.sum(), 3))
    model = ChainField(rng.normal(size=3), np.array([[0.9, -1.2], [0.3, 1.7]]))
    rows = chains(sizes, 5)
    found = model.marginals(features, rows)
    for chain in rows:
        chain = chain[chain >= 0]
        shares = labelings(features[chain] @ model.weights, model.moves)
        expected = [sum(p for labels, p in shares.items() if labels[i]) for i in range(len(chain))]
        assert found[chain] == pytest.approx(expected)


def test_fitted_chains_expect_what_they_saw():
    """At the best fit, expected labels and moves equal the observed ones (but for the small penalty)."""
    rng = np.random.default_rng(5)
    rows = chains(np.full(60, 6), 6)
    labels = np.repeat(rng.integers(0, 2, 120), 3)
    features = np.column_stack([labels + rng.normal(size=360), np.ones(360)])
    model = ChainField.fit(features, rows, labels, steps=800, rate=0.05, decay=1e-6)
    assert model.marginals(features, rows).sum() == pytest.approx(labels.sum(), rel=0.01)
    moves = Counter()
    for chain in rows:
        for path, share in labelings(features[chain] @ model.weights, model.moves).items():
            for move in itertools.pairwise(path):
                moves[move] += share
    seen = Counter(move for chain in rows for move in itertools.pairwise(labels[chain].tolist()))
    assert [moves[m] for m in sorted(seen)] == pytest.approx([seen[m] for m in sorted(seen)], rel=0.02)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


# made-up texts: blanks of other kinds (no-break space, \x1c, \x85) are parts of words
TEXTS = ["", " \n\t", "a b c", "a b c a b c", "a a a a", "x\n\nx\nx \n \n \n", "é ü \x1c \x85\n#|<>* é ü\x0b1 2 3 é ü\x0c1 2 3",
         "line one here\r\nline one here\nline one here", "w " * 3000 + "end"]


@pytest.mark.parametrize("text", TEXTS)
def test_measures_of_odd_texts(text):
    assert measure(text, WordHashes())[:5] == plain_measures(text)


def test_measures_of_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r[0]: list(r[1:6]) for r in measure_texts(docs).collect()}
    assert found == {i: plain_measures(t) for i, t in texts.items()}
