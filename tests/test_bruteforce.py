"""Message queries against a plain-Python restatement of their rules, row by row.

The restatement reads the stored tables with pandas, parses each payload with
the standard ``json`` module (exact decimals), applies the late rule by walking
deliveries in order, and groups with dictionaries. It is slow and obviously
correct; the Spark plans must give the same multisets.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from compare import norm, spark_rows
from wayfarer import schemas
from wayfarer.plans import message_queries as mq

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
MESSAGE_FIELDS = [(n, t) for n, t in schemas.SEARCH_FIELDS if n in schemas.MESSAGE_COLUMNS]


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def parse(text):
    if text is None or not text.lstrip(" \t\r\n").startswith("{"):
        return None
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def is_number(v) -> bool:
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def as_long(v, truncate: bool):
    if not is_number(v):
        return None
    d = Decimal(v)
    if not truncate and d != d.to_integral_value():
        return None
    n = int(d)
    return n if LONG_MIN <= n <= LONG_MAX else None


def typed(obj: dict, fields, truncate=("id",)):
    """(values, fits) of an object typed as the fields; ints as bigint."""
    out, fits = {}, True
    for name, dtype in fields:
        v = obj.get(name)
        if v is None:
            out[name] = None
            continue
        if isinstance(dtype, (schemas.T.IntegerType, schemas.T.LongType)):
            t = as_long(v, name in truncate)
        elif isinstance(dtype, schemas.T.DoubleType):
            t = float(v) if is_number(v) else None
        else:
            t = v if isinstance(v, str) else None
        fits = fits and t is not None
        out[name] = t
    return out, fits


def minute(ts: pd.Timestamp) -> dt.datetime:
    return ts.floor("min").tz_convert("UTC").tz_localize(None).to_pydatetime()


def messages_with_rules(root: str, late_rule: bool):
    msgs = load(root, "search_messages").sort_values("recv_seq", kind="stable")
    prior, kept = None, []
    for seq, group in msgs.groupby("recv_seq", sort=True):
        for row in group.itertuples(index=False):
            w = minute(row.publish_time)
            end = w + dt.timedelta(seconds=60)
            late = prior is not None and prior >= end
            if not (late_rule and late):
                kept.append((row, w))
        top = group["publish_time"].max().tz_convert("UTC").tz_localize(None).to_pydatetime()
        prior = top if prior is None else max(prior, top)
    return kept


def good_messages(kept):
    good, bad = [], []
    for row, w in kept:
        obj = parse(row.payload)
        rec, fits = typed(obj, MESSAGE_FIELDS) if obj is not None else ({}, False)
        if obj is not None and fits and rec.get("id") is not None:
            good.append((row, w, rec))
        else:
            bad.append((row, w))
    return good, bad


def lookup_rows(root: str):
    log = load(root, "search_log")
    by_id = defaultdict(list)
    for row in log.itertuples(index=False):
        by_id[int(row.id)].append(tuple(None if pd.isna(getattr(row, c)) else int(getattr(row, c))
                                        for c in schemas.LOCATION_COLUMNS))
    return by_id


def enrich_expected(root: str, late_rule: bool):
    good, bad = good_messages(messages_with_rules(root, late_rule))
    by_id = lookup_rows(root)
    pairs = defaultdict(list)
    for row, w, rec in good:
        pairs[(w, rec["id"])].append(rec)
    rows, refused = Counter(), Counter()
    for (w, i), recs in pairs.items():
        n = len(by_id.get(i, []))
        if len(recs) >= 2:
            refused[norm((w, i, None, "repeated_in_window"))] += 1
        elif n == 0:
            refused[norm((w, i, None, "no_lookup_row"))] += 1
        elif n >= 2:
            refused[norm((w, i, None, "many_lookup_rows"))] += 1
        else:
            loc = dict(zip(schemas.LOCATION_COLUMNS, by_id[i][0]))
            rec = {**recs[0], **loc}
            rows[norm(tuple(rec[c] for c in schemas.SEARCH_COLUMNS))] += 1
    for row, w in bad:
        refused[norm((w, None, row.msg_id, "bad_message"))] += 1
    return rows, refused, good, by_id


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_batch_enrichment(spark, root):
    rows, _, _, _ = enrich_expected(root, late_rule=False)
    assert spark_rows(mq.batch_location_enrich(spark, root)) == rows


def test_stream_rules_replayed(spark, root):
    rows, refused, good, by_id = enrich_expected(root, late_rule=True)
    assert spark_rows(mq.stream_location_enrich_replay(spark, root)) == rows
    assert spark_rows(mq.stream_enrich_violations(spark, root)) == refused

    ids = defaultdict(list)
    for _, w, rec in good:
        ids[w].append(rec["id"])
    want = Counter(norm((w, w + dt.timedelta(seconds=60), tuple(sorted(v)))) for w, v in ids.items())
    assert spark_rows(mq.collect_window_ids(spark, root)) == want

    lookups = Counter()
    for w, v in ids.items():
        for i in set(v):
            for loc in by_id.get(i, []):
                lookups[norm((w, i, *loc))] += 1
    assert spark_rows(mq.keyed_location_lookup(spark, root)) == lookups

    groups = defaultdict(list)
    for row, w, rec in good:
        groups[(w, rec["id"])].append(row.payload)

    def loc_key(loc):
        return tuple((x is not None, x if x is not None else 0) for x in loc)

    cogroup = Counter()
    for (w, i), payloads in groups.items():
        locs = [dict(zip(schemas.LOCATION_COLUMNS, loc)) for loc in sorted(by_id.get(i, []), key=loc_key)]
        cogroup[norm((w, i, tuple(sorted(payloads, key=lambda s: s.encode())), tuple(locs)))] += 1
    assert spark_rows(mq.windowed_cogroup(spark, root)) == cogroup


def test_keying_and_validation(spark, root):
    msgs = load(root, "search_messages")
    keyed, reasons, fitting = Counter(), Counter(), Counter()
    for row in msgs.itertuples(index=False):
        obj = parse(row.payload)
        if obj is None:
            reasons[(row.recv_seq, row.msg_id, "not_json")] += 1
            continue
        key = as_long(obj.get("id"), True)
        if key is not None:
            keyed[(row.recv_seq, key, row.payload)] += 1
        rec, fits = typed(obj, [(n, t) for n, t in schemas.SEARCH_FIELDS])
        if fits:
            fitting[norm((row.recv_seq, *[rec[c] for c in schemas.SEARCH_COLUMNS]))] += 1
        if obj.get("id") is None:
            reasons[(row.recv_seq, row.msg_id, "no_id")] += 1
        elif key is None:
            reasons[(row.recv_seq, row.msg_id, "bad_id")] += 1
        elif not fits:
            reasons[(row.recv_seq, row.msg_id, "bad_type")] += 1
    assert spark_rows(mq.json_key_by_id(spark, root)) == keyed
    assert spark_rows(mq.message_payload_validation(spark, root)) == reasons
    assert spark_rows(mq.json_to_rows(spark, root)) == fitting


def test_distinct_users_per_window(spark, root):
    msgs = load(root, "search_messages")
    users, counts = defaultdict(set), Counter()
    for row in msgs.itertuples(index=False):
        obj = parse(row.payload)
        if obj is None:
            continue
        w = minute(row.publish_time)
        counts[w] += 1
        u = obj.get("user_id")
        if is_number(u):
            users[w].add(Decimal(u).normalize())
    want = Counter(norm((w, len(users[w]), n)) for w, n in counts.items())
    assert spark_rows(mq.distinct_users_per_window(spark, root)) == want


def test_batch_refusals(spark, root):
    _, refused, _, _ = enrich_expected(root, late_rule=False)
    assert spark_rows(mq.batch_enrich_violations(spark, root)) == refused


def _canon(value, top=False):
    """JSON value for comparison: numbers as floats, nested objects with sorted keys."""
    if isinstance(value, list) and value and all(isinstance(p, tuple) and len(p) == 2 for p in value):
        pairs = [(k, _canon(v)) for k, v in value]
        return tuple(pairs) if top else tuple(sorted(pairs))
    if isinstance(value, list):
        return tuple(_canon(v) for v in value)
    if isinstance(value, (int, float, Decimal)) and not isinstance(value, bool):
        return float(value)
    return value


def _pairs(text):
    return _canon(json.loads(text, object_pairs_hook=list, parse_float=Decimal), top=True)


def test_json_merge(spark, root):
    by_id = lookup_rows(root)
    want = Counter()
    for row in load(root, "search_messages").itertuples(index=False):
        obj = parse(row.payload)
        if obj is None:
            continue
        key = as_long(obj.get("id"), True)
        if key is None or len(by_id.get(key, [])) != 1:
            continue
        left = json.loads(row.payload, object_pairs_hook=list, parse_float=Decimal)
        right = list(zip(schemas.LOCATION_COLUMNS, by_id[key][0]))
        rmap = dict(right)
        merged = [(k, rmap[k] if k in rmap else v) for k, v in left]
        merged += [(k, v) for k, v in right if k not in dict(left)]
        want[(row.recv_seq, _canon(merged, top=True))] += 1
    got = Counter((r.recv_seq, _pairs(r.merged)) for r in mq.json_merge(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("spec", ["fill_excess", "fill_origin", "fill_counts", "empty"])
def test_rule_lists(spark, root, spec):
    from wayfarer.plans import topic_queries

    specs = load(root, "rule_specs")
    steps = [json.loads(s, object_pairs_hook=list) for s in
             specs[specs.spec_name == spec].drop_duplicates("step").sort_values("step")["spec"]]
    want = Counter()
    for row in load(root, "sync_topic").itertuples(index=False):
        if parse(row.msg_value) is None:
            continue
        obj = json.loads(row.msg_value, object_pairs_hook=list, parse_float=Decimal)
        for step in steps:
            for key, value in step:
                keys = [k for k, _ in obj]
                if key not in keys:
                    obj.append((key, value))
                elif dict(obj)[key] is None:
                    obj = [(k, value if k == key else v) for k, v in obj]
        want[(row.topic, row.partition_id, row.msg_offset, _canon(obj, top=True))] += 1
    got = Counter((r.topic, r.partition_id, r.msg_offset, _pairs(r.value))
                  for r in topic_queries.rule_chains(spark, root, [spec]).collect())
    assert got == want


INT_RANGE = {schemas.T.IntegerType(): 2 ** 31, schemas.T.LongType(): 2 ** 63}


def _searches(root):
    """(record, values, fits) of each record of the search table's topic; values are None without an integral id."""
    for row in load(root, "sync_topic").itertuples(index=False):
        if row.topic == "in-jdbcavrotable":
            obj = parse(row.msg_value)
            values, fits = typed(obj, schemas.SEARCH_FIELDS, truncate=()) if obj is not None else ({"id": None}, False)
            for name, kind in schemas.SEARCH_FIELDS:
                if isinstance(values.get(name), int) and not -INT_RANGE[kind] <= values[name] < INT_RANGE[kind]:
                    values[name], fits = None, False
            yield row, values if values["id"] is not None else None, fits


def test_search_table_from_topic(spark, root):
    from wayfarer.operators import topic_rows
    from wayfarer.plans import topic_queries

    newest, refused = {}, 0
    for row, values, fits in _searches(root):
        if values is None or not fits:
            refused += 1
            continue
        at = (row.ts, row.partition_id, row.msg_offset)
        if values["id"] not in newest or newest[values["id"]][0] < at:
            newest[values["id"]] = at, norm(tuple(values.values()))
    records = topic_rows.typed_searches(topic_queries.table_records(spark, root))
    assert spark_rows(topic_rows.newest_searches(records)) == Counter(v for _, v in newest.values())
    assert topic_rows.refused_searches(records).count() == refused


def test_sync_reconciliation(spark, root):
    from wayfarer.plans import topic_queries

    table = {}
    for row in spark.read.parquet(os.path.join(root, "search_log.parquet")).select(*schemas.SEARCH_COLUMNS).collect():
        table.setdefault(row.id, tuple(row))
    found, topic = {}, set()
    for _, values, fits in _searches(root):
        if values is not None:
            topic.add(values["id"])
            if values["id"] not in table:
                found[values["id"]] = "not_in_table"
            elif not fits or tuple(values[c] for c in schemas.SEARCH_COLUMNS) != table[values["id"]]:
                found[values["id"]] = "differs"
    found |= dict.fromkeys(table.keys() - topic, "not_on_topic")
    got = topic_queries.sync_reconciliation(spark, root).collect()
    assert {r.id: r.finding for r in got} == found and len(got) == len(found)


def test_late_messages_are_recovered_once(spark, root):
    lookup = Counter(load(root, "search_log")["id"])
    latest, pairs = None, defaultdict(list)
    for seq, rows in load(root, "search_messages").sort_values("recv_seq").groupby("recv_seq"):
        for row in rows.itertuples(index=False):
            obj, start = parse(row.payload), minute(row.publish_time)
            values, fits = typed(obj, MESSAGE_FIELDS) if obj is not None else ({"id": None}, False)
            if fits and values["id"] is not None:
                late = latest is not None and norm(latest) >= start + dt.timedelta(minutes=1)
                pairs[start, values["id"]].append((late, norm(tuple(values.values()))))
        latest = max(filter(None, [latest, *rows.publish_time.map(lambda t: t.to_pydatetime())]))
    want = Counter(found[0][1] for (_, i), found in pairs.items() if len(found) == 1 and found[0][0] and lookup[i] == 1)
    got = mq.late_message_recovery(spark, root)
    assert spark_rows(got.select(*schemas.MESSAGE_COLUMNS)) == want
