"""One-minute event-time windows over the message stream, and the late-row rule.

A message belongs to the UTC minute [start, start + 60 s) holding its publish
time. Messages are delivered in ``recv_seq`` order; a message is late, and is
dropped by a windowed stream, when some message delivered before it (smaller
``recv_seq``) has a publish time at or after its window's end. That is a
watermark with zero delay, applied per message.

The late rule needs, for every message, the largest publish time among all
earlier deliveries: a prefix maximum in delivery order. It is computed without
funnelling the stream through one task:

1. copies of a delivery (same ``recv_seq``) collapse to one row, pre-aggregated
   before the shuffle, so a hot delivery costs nothing extra;
2. deliveries are cut into blocks of 2^20 consecutive ``recv_seq`` numbers, which
   can never hold more deliveries than that;
3. each block's maximum is taken, and the prefix over the block maxima is found
   in the same way, with blocks of blocks;
4. within a block, a running maximum over the earlier deliveries of that block;
5. both prefixes combine into the flag, which joins back to every copy.

Deliveries of several sources, such as the partitions of a topic, have no common
order. With a ``source`` column the rule holds within each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_SECONDS = 60

# Deliveries in a block: 2^BLOCK_BITS consecutive numbers, sorted in one task.
BLOCK_BITS = 20


def window_start(ts: Column | str) -> Column:
    """Start of the UTC minute holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, f"{WINDOW_SECONDS} seconds").start


def window_end(start: Column) -> Column:
    return start + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")


def _earlier_max(rows: DataFrame, by: list[str], seq: str, value: str, bits: int, levels: int) -> DataFrame:
    """``rows`` (one per ``by`` and ``seq``) with ``earlier``, the largest ``value`` at a smaller ``seq`` of the same ``by``.

    With no levels left the rows are few (the blocks of the blocks) and form one ordered window.
    """
    before = Window.partitionBy(*by).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    if not levels:
        return rows.withColumn("earlier", F.max(value).over(before))
    block = f"_block{levels}"
    rows = rows.withColumn(block, F.shiftright(seq, bits))
    blocks = rows.groupBy(*by, block).agg(F.max(value).alias("_block_max"))
    blocks = _earlier_max(blocks, by, block, "_block_max", bits, levels - 1)
    blocks = blocks.select(*by, block, F.col("earlier").alias("_before"))
    inside = Window.partitionBy(*by, block).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.withColumn("_inside", F.max(value).over(inside)).join(blocks, [*by, block])
    return joined.withColumn("earlier", F.greatest("_before", "_inside")).drop(block, "_before", "_inside")


def prior_max(
    df: DataFrame,
    seq: str = "recv_seq",
    ts: str = "publish_time",
    carried: Column | None = None,
    bits: int = BLOCK_BITS,
    source: str | None = None,
) -> DataFrame:
    """Per distinct ``seq``: the largest ``ts`` among rows with a smaller ``seq``.

    Returns columns ``seq``, ``ts`` and ``prior_ts`` (null when nothing came
    earlier), after ``source`` if given; then only rows of the same source count.
    ``carried`` is the largest time seen before these rows, such as the maximum
    of earlier micro-batches; it is folded into every prior and may use ``source``.
    """
    by = [source] if source else []
    seqs = df.groupBy(*by, seq).agg(F.max(ts).alias(ts))
    prior = F.col("earlier") if carried is None else F.greatest("earlier", carried)
    return _earlier_max(seqs, by, seq, ts, bits, 2).select(*by, seq, ts, prior.alias("prior_ts"))


def flag_late(
    df: DataFrame,
    seq: str = "recv_seq",
    ts: str = "publish_time",
    carried: Column | None = None,
    bits: int = BLOCK_BITS,
    source: str | None = None,
) -> DataFrame:
    """``df`` with ``window_start`` and ``late``: its window had closed before it arrived."""
    keys = [source, seq] if source else [seq]
    priors = prior_max(df, seq, ts, carried, bits, source).select(*keys, "prior_ts")
    out = df.join(priors, keys, "left").withColumn("window_start", window_start(F.col(ts)))
    late = F.coalesce(F.col("prior_ts") >= window_end(F.col("window_start")), F.lit(False))
    return out.withColumn("late", late).drop("prior_ts")


def late_rows(messages: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """The message rows a zero-delay one-minute window stream drops, copies included."""
    flagged = flag_late(messages, bits=bits)
    return flagged.where("late").select("recv_seq", "msg_id", "publish_time", "window_start")


def window_counts(messages: DataFrame, ts: str = "publish_time") -> DataFrame:
    """Messages per one-minute window, late ones and copies included."""
    return messages.groupBy(window_start(F.col(ts)).alias("window_start")).agg(F.count(F.lit(1)).alias("messages"))

