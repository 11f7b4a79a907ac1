"""The training-data operators on small tables with odd rows, against plain restatements."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfarer.llm import exact, mixing, packing, quality, records, repeats, rules, sharding, similar, toxicity
from wayfarer.llm.tokens import WordEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string, row string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, nulls, blanks, one long text, and columns
    whose names the operators use themselves."""
    rng = random.Random(5)
    passage, base = _words(rng, 40), _words(rng, 120).split()
    texts = [None, "", " \n\t ", "one", "One  ", "é x ü", "a b c d", passage, _words(rng, 6000)]
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 120, 10)]
    texts += [f"{_words(rng, 60)} {passage}\n{_words(rng, 30)}" for _ in range(6)] + [_words(rng, 80)] * 5
    return [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, 1, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def strange(spark, rows):
    """Rows that repeat, and rows without doc_id."""
    return spark.createDataFrame(rows[:8] * 2 + [(None, *r[1:]) for r in rows[:8]], SCHEMA)


def _tokenizer(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = Tokenizer.from_file(path)
    return path, lambda text: found.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_tokenizers_own(name, rows, sf0001):
    path, encode = _tokenizer(name)
    special = next(iter(Tokenizer.from_file(path).get_added_tokens_decoder().values())).content
    # made-up texts with special tokens and white space of all kinds
    texts = [r[1] for r in rows] + pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist()
    texts += [f"a {special} b", special, f"x{special}", "a\u00a0 b", " a", "a ", "\n", "a\tb\nc", "a\x1c\x1cb", "x\u2003\u2003y", "\0a b", "Ab, ab. ab.. Ab", "é, 5."]
    coder = WordEncoder(path, max_words=3000)
    for part in (texts, texts[::-1], texts[5:9]):
        ids, sizes = coder.encode(pa.array(part).slice(1))
        assert [list(x) for x in np.split(ids, np.cumsum(sizes)[:-1])] == [encode(t) for t in part[1:]]


def test_packing_keeps_every_token_once_within_all_limits(docs, rows):
    path, encode = _tokenizer("byte_bpe_50k.json")
    limits = packing.Limits(tokens=256, segments=3, loss_tokens=200)
    got = packing.pack_examples(docs, path, 1, limits, prompt="lang").collect()
    texts = {r[0]: (encode(r[2]), encode(r[1])) for r in rows}
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append((r.start, list(np.frombuffer(r.ids, "<u4"))))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.length - max(0, min(r.length, len(texts[r.doc_id][0]) - r.start))))
    assert {d: [i for _, ids in sorted(p) for i in ids] for d, p in pieces.items()} == {d: [*a, *b, 1] for d, (a, b) in texts.items()}
    for s in sequences.values():
        ends = np.cumsum([n for _, n, _ in sorted(s)])
        assert [o for o, _, _ in sorted(s)] == [0, *ends[:-1]] and ends[-1] <= 256 and len(s) <= 3 and sum(x for *_, x in s) <= 200


def test_similar_documents_match_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.link_similar(docs).collect()}
    assert got == {d: (len(s), label[d]) for d, s in sets.items()}


def test_similar_texts_link_past_missing_and_repeated_ids(spark):
    words = _words(random.Random(8), 100).split()
    near = [" ".join(words[:i] + ["other"] * (i < 100) + words[i + 1 :]) for i in (100, 40)]
    middle = " ".join([*words[:40], "other", *words[41:], "end"])
    lone = _words(random.Random(9), 50)
    # made-up rows: id 2 has two texts, and one text has no id at all
    docs = spark.createDataFrame([(2, near[0]), (2, lone), (1, lone + " x y"), (None, middle), (5, near[1])], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar.link_similar(docs).collect())
    assert got == [(0, 97, 2), (1, 48, 1), (2, 46, 1), (2, 96, 2), (5, 96, 2)]


def test_texts_with_one_passage_in_common_are_not_compared(spark):
    # made-up texts of 300 words: all quote one sentence, and the last is a copy of the first but for a word
    quote = " ".join(f"quoted{i}" for i in range(20))
    texts = [f"{quote} " + " ".join(f"own{d}x{i}" for i in range(280)) for d in range(10)]
    docs = spark.createDataFrame([(t,) for t in [*texts, f"{texts[0]}s"]], "text string")
    edges = similar._coarse_edges(docs, 5, np.zeros(similar.CELLS, np.uint8)).collect()
    assert len(edges) == 1


def test_similar_classes_over_several_tiles(docs, monkeypatch):
    want = {tuple(r) for r in similar.link_similar(docs).collect()}
    monkeypatch.setattr(similar, "TILE", 300)
    assert {tuple(r) for r in similar.link_similar(docs).collect()} == want


def test_edited_copies_of_one_text_never_meet_in_one_tile(spark, monkeypatch):
    # made-up texts: each copy is similar to the original, but not to the other copies
    rng = random.Random(4)
    words = _words(rng, 200).split()
    texts = [" ".join(f"new{i}" if k % 50 == i % 50 else w for k, w in enumerate(words)) for i in range(50)]
    docs = spark.createDataFrame([*enumerate(texts, 1), (70, " ".join(words)), (80, _words(rng, 190))], "doc_id long, text string")
    tiles, links = [], similar._tile_links

    def watched(rows):
        tiles.extend(r.n for r in rows.groupBy("coarse", "tile").agg((F.sum(F.octet_length("shingles")) / 8).alias("n")).collect())
        return links(rows)

    monkeypatch.setattr(similar, "TILE", 180)
    monkeypatch.setattr(similar, "_tile_links", watched)
    got = {r.doc_id: r.component_id for r in similar.link_similar(docs).collect()}
    assert got == {**dict.fromkeys([*range(1, 51), 70], 1), 80: 80}
    assert max(tiles) < 51 * 196 / 4 and sum(tiles) < 3 * 51 * 196


def test_records_read_back_in_any_order(docs, rows, tmp_path):
    path, encode = _tokenizer("word_bpe_49k.json")
    index = records.write_records(docs, f"file://{tmp_path}/tokens", path, 2)
    got = records.read_records(index.orderBy(F.desc("doc_id"))).collect()
    assert {r.doc_id: list(np.frombuffer(r.ids, "<u4")) for r in got} == {r[0]: [*encode(r[1]), 2] for r in rows}
    record = records.framed([b"payload"])[0]
    with pytest.raises(ValueError):
        records.unframed([record[:-5] + b"x" + record[-4:]])


def test_mix_meets_the_targets_and_repeats_itself(docs, rows):
    plan = mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", mixing.words_taken().alias("taken"))
    got = {r.doc_id: r for r in plan.collect()}
    assert {tuple(r) for r in plan.collect()} == {tuple(r) for r in mixing.mix_sources(docs).select(*plan.columns[:4], mixing.words_taken()).collect()}
    taken, target = Counter(), {}
    for doc_id, _, _, source, *_ in rows:
        taken[source] += got[doc_id].taken
        target[source] = got[doc_id].target
        assert 0 <= got[doc_id].taken <= 2 * got[doc_id].size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got.values()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(taken.values())


def test_mix_draws_repeated_rows_each_for_itself(strange):
    taken = mixing.mix_sources(strange).select(F.sum(mixing.words_taken())).first()[0]
    assert sum(len((r.text or "").encode().split()) for r in mixing.mixed_documents(strange).collect()) == taken


def test_mix_keeps_columns_of_any_name_and_type(docs):
    more = docs.select("*", F.lit(1).alias("draw"), F.col("doc_id").alias("row_key"), F.create_map("doc_id", "text").alias("notes"))
    got = mixing.mixed_documents(more)
    assert got.columns == more.columns
    assert got.select(docs.columns).exceptAll(mixing.mixed_documents(docs)).count() == 0
    assert all(r.notes.keys() == {r.doc_id} == {r.row_key} for r in got.collect())


def test_each_source_gets_its_own_target(spark):
    # made-up sizes: a's share stops at twice its size, and b and c take over the excess by weight
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 190), ("a", 10)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 40, "b": 200, "c": 225})


def test_exact_copies(docs, rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    want = {(d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    assert {tuple(r) for r in exact.mark_copies(docs).collect()} == want
    left = exact.without_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())


def _without_repeats(rows) -> dict[int, tuple]:
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, s in enumerate(own):
            if s in seen:
                gone[i : i + 50] = True
        seen.update(own)
        want[doc_id] = (len(data), int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    return want


def test_repeated_passages(docs, rows):
    got = repeats.repeated_spans(docs).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.first for s in r.spans), r.kept_sha256) for r in got} == _without_repeats(rows)


def test_passages_over_many_suffix_arrays(spark, monkeypatch, docs, rows):
    """Suffix arrays of a few pieces each, while no anchor counts as frequent, and many groups of anchors."""
    monkeypatch.setattr(repeats, "_frequent_anchors", lambda pieces: pieces.select("anchor").limit(0))
    monkeypatch.setattr(repeats, "SHARD", 300)
    monkeypatch.setattr(repeats, "ANCHORED", 5000)
    got = repeats.repeated_spans(docs).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.first for s in r.spans), r.kept_sha256) for r in got} == _without_repeats(rows)


def test_a_passage_in_most_texts_is_not_gathered_in_one_task(spark, monkeypatch):
    # made-up texts: one line in each, between words of its own
    rng = random.Random(6)
    line = _words(rng, 30)
    rows = [(i, f"{_words(rng, 20)} {line} {_words(rng, 20)}") for i in range(80)] + [(80, "ab" * 60), (81, "x" + "ab" * 50)]
    most, first_owners = [], repeats._first_owners

    def watched(pieces, *rest):
        most.append(pieces.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("n")).agg(F.max("n")).first()[0] or 0)
        return first_owners(pieces, *rest)

    monkeypatch.setattr(repeats, "SHARD", 1000)
    monkeypatch.setattr(repeats, "_first_owners", watched)
    got = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.first for s in r.spans), r.kept_sha256) for r in got} == _without_repeats(rows)
    assert most and max(most) <= 1000


def test_shards_are_even_and_slots_gapless(docs, rows):
    got = sharding.shuffle_to_shards(docs, shards=5).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == len(rows) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())


def test_hypergeometric_draws():
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert np.mean(draws) == pytest.approx(6, abs=0.15) and np.var(draws) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)
    assert abs(sharding.hypergeometric(rng, 10**11, 10**11, 10**10) - 5 * 10**9) < 10**6


def test_rule_bound_is_exact():
    assert rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, abs=1e-9)
    assert rules.certified_cutoff([50] + [0] * 200, [0] * 150 + [5] + [0] * 50, 0.05, 0.01) is None  # too few labels
    assert rules.certified_cutoff([500] + [0] * 200, [0] * 150 + [5] + [0] * 50, 0.05, 0.01) == 150


def test_rules_together_spare_good_documents(spark):
    # made-up measures: three rules would each reject other good documents, 3 % of them; the last one none
    rows = [(i, 100, 1000, 400 * (i % 100 < 3), 0, 40 * (3 <= i % 100 < 6), 400 * (6 <= i % 100 < 9), 0, 1) for i in range(2000)]
    rows += [(i, 100, 1000, 400, 0, 40, 400, 400, 0) for i in range(2000, 2400)]
    known = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in ["doc_id", *rules.MEASURES, "quality"]))
    measures = known.drop("quality")
    kept = rules.apply_rules(measures, rules.certified_rules(measures, known)).where("kept").join(known.select("doc_id", "quality"), "doc_id")
    counts = {r.quality: r["count"] for r in kept.groupBy("quality").count().collect()}
    assert counts[1] >= 0.95 * 2000 and 0 not in counts


def test_classifiers_on_unseen_documents():
    rng = random.Random(3)
    good = [_words(rng, 60) + "\n" + _words(rng, 40) for _ in range(160)]
    bad = [" | ".join(_words(rng, 60).upper().split()) for _ in range(160)]
    toxic = [f"{g[:80]} zzrude{i % 9} {g[80:]}" for i, g in enumerate(good)]  # made-up toxic words
    labels = np.repeat([1.0, 0.0], 100)
    scores = quality.QualityModel.fit(good[:100] + bad[:100], labels).scores(good[100:] + bad[100:] + ["", " "])
    assert (scores[:60] > 0.7).all() and (scores[60:120] < 0.3).all() and np.isfinite(scores).all()
    model = toxicity.ToxicityModel.fit(toxic[:100] + good[:100], labels)
    found = list(model.tag(toxic[100:] + good[100:] + [""], toxicity.Telling(model.stem_odds)))
    assert np.mean([s >= 0.7 for s, _ in found[:60]]) > 0.9 and np.mean([s < 0.7 for s, _ in found[60:]]) > 0.9
    assert all("zzrude" in t[a:b] for t, (_, spans) in zip(toxic[100:], found) for a, b in spans[:1])


OPERATORS = {
    "pack": lambda d: packing.pack_examples(d, _tokenizer("byte_bpe_50k.json")[0], 1),
    "similar": similar.link_similar, "mix": mixing.mix_sources, "mixed": mixing.mixed_documents, "copies": exact.mark_copies,
    "distinct": exact.without_copies, "measures": rules.measure_texts, "spans": repeats.repeated_spans,
    "shards": sharding.shuffle_to_shards,
    "quality": lambda d: quality.score_quality(d, quality.QualityModel.fit(["a b", "| |"], np.array([1.0, 0.0]))),
    "toxicity": lambda d: toxicity.tag_toxicity(d, toxicity.ToxicityModel.fit(["a b", "c"], np.array([1.0, 0.0]))),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_empty_and_strange_tables(name, empty, strange):
    assert OPERATORS[name](empty).count() == 0
    got = OPERATORS[name](strange).count()
    if name not in ("mixed", "distinct"):
        assert got >= strange.count()


def test_checksums_of_texts_survive_sharding(spark, sf0001):
    got = sharding.sharded_documents(spark, sf0001).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {d: (len(t) + 8, zlib.crc32(t)) for d, t in texts.items()}
