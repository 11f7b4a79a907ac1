"""The filter audit against a restatement that runs every order of the filters document by document."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from wayfarer.llm import audit

SCHEMA = "doc_id long, text string, source string, part string, good string"


def _fails(rows: list[tuple]) -> list[tuple[str, str]]:
    """Source and failed filters of each row."""
    first, out = {}, []
    for doc_id, text, *_ in sorted(rows):
        first.setdefault(text or "", doc_id)
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = [w for w in text.encode().split() if w]
        failed = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)) + "D" * any(c in text for c in "#$%&*|")
        out.append((source or "", failed + "E" * (first[text] < doc_id)))
    return out


def _audited(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    want, parts = {}, {}
    for (part, failed), row in zip(_fails(rows), rows):
        parts.setdefault(part, []).append((failed, labels.get(row[0], (0, 0))))
    for part, docs in parts.items():
        by_order, removals = {}, dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removals[f] += len(gone)
                by_order["".join(order), step] = (
                    len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == f for d in docs),
                    sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone),
                )
        want |= {(part, o, s): (*v, removals[o[s - 1]]) for (o, s), v in by_order.items()}
    return want


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts that fail every mix of filters, copies across sources, nulls and blanks."""
    rng = random.Random(2)
    texts = [None, "", " \t\n", "É x", "a\x0bb\x1cc"]
    for _ in range(90):
        words = [f"w{rng.randrange(rng.choice([20, 4000]))}" for _ in range(rng.choice([30, 199, 200, 260]))]
        words += ["ABCDEFGH" * 4] * rng.choice([0, 0, 1]) + [rng.choice("#$%&*|")] * rng.choice([0, 0, 1])
        texts.append(rng.choice([" ", "\n", " \x0c"]).join(words))
    texts += rng.choices(texts, k=60)
    return [(i, t, rng.choice([None, "", "a", "b"]), "x", "y") for i, t in enumerate(texts)]


def test_every_order_matches_a_run_of_the_filters(spark, rows):
    rng = random.Random(3)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)}
    counts = audit.failure_counts(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit.audit_filters(counts, "ABCDE").collect()}
    assert got == _audited(rows, labels)


def test_potentials_share_out_all_removals():
    removed = audit.removed_by({0: 5, 1: 3, 3: 7, 6: 2}, 3)
    found = audit.potentials(removed, 3)
    assert [found[7] - 3 * found[7 ^ 1 << i] for i in range(3)] == [6 * 3 + 3 * 7, 3 * 7 + 3 * 2, 3 * 2]


def test_repeated_rows_and_missing_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string").selectExpr("*", "'s' source")
    got = {r.failed: r.docs for r in audit.failure_counts(docs, labels).collect()}
    assert got == {1: 2, 1 + 16: 2}
    none = audit.failure_counts(docs.where("false"), labels)
    assert none.count() == 0 and audit.audit_filters(none, "ABCDE").count() == 0
