"""Phrase mining against counts of every phrase of the texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wayfarer.llm import phrases


def _mined(rows: list[tuple], least: int, best: int) -> list[tuple]:
    f, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            f.setdefault(lang, Counter()).update(tuple(piece[i : i + n]) for n in range(1, 5) for i in range(len(piece) - n + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        ranked = []
        for p, a in found.items():
            if 100 * longer[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, words[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words, some of which turn up only late, with odd marks, copies and nulls."""
    rng = random.Random(7)
    names = ["Ab", "ab", "É", "é", "x\x1cy", "#", "c-d", *(f"w{i}" for i in range(25))]
    rows = [(None, None), ("en", ""), ("en", " . \t,"), ("", "one"), ("und", "a b a b")]
    for i in range(260):
        few = names[: rng.choice([4, 12, len(names)])] + ["late", "Comer"] * (i > 200)
        words = [rng.choice(few) + rng.choice(["", "", "", "", ",", ".\n", "\x0b", "\t"]) for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(words)))
    return rows + rows[100:130] * 2


@pytest.mark.parametrize("shards, run", [(1, 8_000_000), (3, 700), (5, 3000)])
def test_phrases_match_full_counts(spark, monkeypatch, rows, shards, run):
    monkeypatch.setattr(phrases, "RUN", run)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 phrase", "2 run")
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs, least=12, best=40, shards=shards).collect())
    assert got == _mined(rows, 12, 40) and len(got) > 60


def test_shared_marks_change_no_count(spark, monkeypatch, rows):
    monkeypatch.setattr(phrases, "MARK_BITS", 3)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in phrases.mine_phrases(docs, least=12, best=40).collect()) == _mined(rows, 12, 40)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_frequent_phrases_are_spelled_by_many_runs(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RUN", 100)
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([("en", text)] * 40, "lang string, text string")
    runs = phrases.staged(phrases.word_runs(docs, 1), "runs").cache()
    spelled = phrases.frequent_phrases(runs, 30, 4, 1).groupBy("run").count().collect()
    assert runs.count() == 40 and len(spelled) > 20 and max(r["count"] for r in spelled) < 30
