"""Per-record transforms and health checks over an exported record log.

Everything here is a single pass (or a pass plus a small second pass) of
column expressions and partial aggregates over the log. Skew matters: one key
can hold a large share of a topic, so per-key work is always aggregated
map-side before the shuffle, and per-topic rankings go through
:func:`ledgerline.operators.sequence.top_k_per_group`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json_payloads as jp
from ledgerline.functions.hashing import crc32_partition, murmur2_partition
from ledgerline.functions.text import byte_length, decode_utf8
from ledgerline.operators import offsets
from ledgerline.operators.sequence import running_max_before, top_k_per_group
from ledgerline.sources.logs import POSITION, records, whole_records


def record_describe(log: DataFrame) -> DataFrame:
    return whole_records(log).select(
        *POSITION, "timestamp",
        byte_length(F.col("key")).alias("key_bytes"),
        byte_length(F.col("value")).alias("value_bytes"),
        "value",
    )


def payload_decode(log: DataFrame) -> DataFrame:
    return whole_records(log).select(
        *POSITION,
        decode_utf8(F.col("key")).alias("key_text"),
        decode_utf8(F.col("value")).alias("value_text"),
    )


def transform_values(log: DataFrame, fn) -> DataFrame:
    """Apply a payload rewrite to every record, keeping position and key."""
    return whole_records(log).select(*POSITION, "key", fn(F.col("value")).alias("value_out"))


def extract_values(log: DataFrame, fn) -> DataFrame:
    """Like ``transform_values``, for rewrites that keep a few short fields of a payload.

    They run where the log is read, so the shuffle that removes copies of a
    position carries the short results rather than the payloads.
    """
    return records(log.select(*POSITION, "key", fn(F.col("value")).alias("value_out")))


def duplicate_positions(log: DataFrame) -> DataFrame:
    """Positions stored more than once, with copy counts and whether the copies agree.

    A first narrow aggregate finds repeated positions; only the rows at those
    positions are compared in full.
    """
    counts = log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = log.join(counts.select(*POSITION), POSITION, "left_semi")
    return repeated.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"),
        (F.countDistinct(F.struct("key", "value", "timestamp")) == 1).alias("identical"),
    )


def offset_gaps(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per listed partition: records held, offset range and offsets skipped inside it."""
    per = log.groupBy("topic", "partition").agg(
        F.countDistinct("offset").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    out = offsets.listed_partitions(partitions).join(per, ["topic", "partition"], "left")
    recs = F.coalesce(F.col("records"), F.lit(0))
    return out.select(
        "topic", "partition", recs.alias("records"), "first_offset", "last_offset",
        F.coalesce(F.col("last_offset") - F.col("first_offset") + 1 - recs, F.lit(0)).alias("gaps"),
    )


def late_records(log: DataFrame, lateness_seconds: int = 60) -> DataFrame:
    """Records whose timestamp is more than the lateness behind an earlier record of the partition."""
    micros = F.unix_micros(F.col("timestamp"))
    recs = records(log).select(*POSITION, "timestamp", micros.alias("_us"))
    with_max = running_max_before(recs, ["topic", "partition"], "offset", "_us", "_max_before")
    behind = F.col("_max_before") - F.col("_us")
    return with_max.where(behind > F.lit(lateness_seconds * 1_000_000)).select(
        *POSITION, "timestamp", behind.alias("behind_us")
    )


def key_counts(log: DataFrame) -> DataFrame:
    """Records per (topic, key), null keys included, each position counted once."""
    return records(log).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


def hot_keys(log: DataFrame, k: int = 10) -> DataFrame:
    """Per topic, the k keys with the most records and their share of the topic."""
    counts = key_counts(log)
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    ranked = top_k_per_group(
        counts.where(F.col("key").isNotNull()), ["topic"],
        [F.col("records").desc(), F.col("key").asc()], k, spread_col="key",
    )
    return ranked.join(totals, ["topic"]).select(
        "topic", "rank", "key", "records", (F.col("records") / F.col("_total")).alias("share")
    )


def partition_counts(partitions: DataFrame) -> DataFrame:
    return partitions.groupBy("topic").agg(F.countDistinct("partition").cast("int").alias("n"))


def misrouted_records(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Keyed records stored outside the partition their key's CRC-32 routes to."""
    keyed = records(log).where(F.col("key").isNotNull()).join(partition_counts(partitions), ["topic"])
    off = F.col("partition") != crc32_partition(F.col("key"), F.col("n"))
    return keyed.withColumn("_off", off).groupBy("topic").agg(
        F.count(F.lit(1)).alias("keyed"),
        F.count(F.when(F.col("_off"), True)).alias("misrouted"),
        F.countDistinct(F.when(F.col("_off"), F.col("key"))).alias("keys_misrouted"),
    )


def key_partition(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per (topic, key): where CRC-32 and Murmur2 routing would send it, and its record count.

    The hashes run once per distinct key, after the records are counted.
    """
    counts = key_counts(log).where(F.col("key").isNotNull())
    with_n = counts.join(partition_counts(partitions), ["topic"])
    return with_n.select(
        "topic", "key", "n",
        crc32_partition(F.col("key"), F.col("n")).alias("crc32_partition"),
        murmur2_partition(F.col("key"), F.col("n")).alias("murmur2_partition"),
        "records",
    )


def value_sizes(log: DataFrame, *cols: str) -> DataFrame:
    """Position, ``cols`` and the payload's byte length (0 for null) as ``value_bytes``.

    Jobs that only need a payload's size take it here, before the position
    dedupe, so the dedupe shuffle moves a number per record instead of the
    payload itself.
    """
    return log.select(*POSITION, *cols,
                      F.coalesce(byte_length(F.col("value")), F.lit(0)).alias("value_bytes"))


def topic_hourly_volume(log: DataFrame) -> DataFrame:
    recs = records(value_sizes(log, "key", "timestamp")).withColumn(
        "hour", F.date_trunc("hour", F.col("timestamp")))
    return recs.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("value_bytes").cast("bigint").alias("value_bytes"),
        F.countDistinct("key").alias("keys"),
        F.count(F.when(F.col("key").isNull(), True)).alias("null_keys"),
    )


def key_cardinality_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct keys per topic and UTC day; exact row counts (repeats included)."""
    return log.groupBy("topic", F.to_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).alias("distinct_keys"),
        F.count(F.lit(1)).alias("records"),
    )


BAD_KINDS = ("bad_utf8", "bad_json")


def classify_payloads(log: DataFrame, keep_bad_rows: bool = False) -> DataFrame:
    """Every record's position with its payload kind.

    Rows are classified where they are read and only (position, kind) goes
    through the dedupe shuffle; exact copies of a row get the same kind. With
    ``keep_bad_rows``, records of a bad kind also carry their key, value and
    timestamp (null for all other records), so a quarantine of broken payloads
    comes from the same pass, without a second read of the log or a join.
    """
    classified = log.select(*POSITION, "key", "value", "timestamp",
                            jp.payload_kind(F.col("value")).alias("kind"))
    if keep_bad_rows:
        bad = F.col("kind").isin(*BAD_KINDS)
        classified = classified.select(
            *POSITION, "kind", *[F.when(bad, F.col(c)).alias(c) for c in ("key", "value", "timestamp")])
    else:
        classified = classified.select(*POSITION, "kind")
    return records(classified)


def payload_kinds(classified: DataFrame) -> DataFrame:
    return classified.groupBy("topic", "kind").agg(F.count(F.lit(1)).alias("records"))


def device_readings(log: DataFrame) -> DataFrame:
    """W2's parse-and-map step: device id and value from each JSON payload.

    Payloads are parsed where they are read; the dedupe shuffle moves the parsed
    fields, not the payload.
    """
    parsed = records(log.select(*POSITION, "key", "timestamp",
                                jp.device_reading(F.col("value")).alias("_r")))
    return parsed.where(F.col("_r").isNotNull()).select(
        *POSITION, "key", "timestamp", "_r.device_id", "_r.value"
    )


def discard_counts(log: DataFrame) -> DataFrame:
    """Rows per topic, with every column read.

    A plain count would let the optimizer read the topic only. Here each row is
    counted by the sign of a hash of all its columns, so all of them are needed.
    """
    digest = F.xxhash64(*log.columns)
    return log.groupBy("topic").agg((F.count_if(digest >= 0) + F.count_if(digest < 0)).alias("rows"))


def partition_balance(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per listed partition: records and payload bytes held, its share of the topic's
    records and its records over the topic's mean per listed partition (1.0 is even).

    One partial aggregate over the distinct positions gives the per-partition
    numbers; topic totals come from the per-partition table (one row per
    partition), so skew in the data never concentrates in a task.
    """
    per = records(value_sizes(log)).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("value_bytes").cast("bigint").alias("value_bytes"),
    )
    grid = offsets.listed_partitions(partitions).join(per, ["topic", "partition"], "left").select(
        "topic", "partition",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("value_bytes", F.lit(0)).cast("bigint").alias("value_bytes"),
    )
    totals = grid.groupBy("topic").agg(
        F.sum("records").alias("_total"), F.count(F.lit(1)).alias("_n"))
    return grid.join(totals, ["topic"]).select(
        "topic", "partition", "records", "value_bytes",
        F.try_divide(F.col("records").cast("double"), F.col("_total")).alias("records_share"),
        F.try_divide(F.col("records") * F.col("_n"), F.col("_total").cast("double")).alias("skew_ratio"),
    )
