"""Start-position lists: ``partition:P,offset:O;partition:P,offset:O;``.

A continuing job is told where to start with such a list. Saved lists are
hand-edited, so parsing is lenient about case and blanks and strict about
numbers: entries are split on ``;``, empty entries are skipped, labels may be
in any case, blanks may surround every item, and P and O must be decimal
integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTRY_PATTERN = r"(?i)^\s*partition\s*:\s*([+-]?[0-9]+)\s*,\s*offset\s*:\s*([+-]?[0-9]+)\s*$"


def spec_entries(specs: DataFrame, partitions: DataFrame, spec_col: str = "spec") -> DataFrame:
    """One row per non-empty entry of every spec, classified.

    Output columns: every input column, ``pos`` (entry position, from 0),
    ``partition``, ``start_offset`` and ``status``, the first that applies of
    ``malformed``, ``negative_offset``, ``unknown_partition``, ``repeated``
    (a later kept entry names the same partition) or ``kept``.
    """
    entries = specs.select(
        "*", F.posexplode(F.split(F.col(spec_col), ";")).alias("pos", "_entry")
    ).where(F.trim(F.col("_entry")) != "")
    p_text = F.regexp_extract(F.col("_entry"), ENTRY_PATTERN, 1)
    o_text = F.regexp_extract(F.col("_entry"), ENTRY_PATTERN, 2)
    parsed = entries.select(
        "*",
        F.when(p_text != "", p_text.try_cast("int")).alias("partition"),
        F.when(o_text != "", o_text.try_cast("bigint")).alias("start_offset"),
    )
    listed = partitions.select("topic", "partition").distinct().withColumn("_listed", F.lit(True))
    parsed = parsed.join(listed, ["topic", "partition"], "left")
    base_status = (
        F.when(~F.col("_entry").rlike(ENTRY_PATTERN), "malformed")
        .when(F.coalesce("start_offset", F.lit(0)) < 0, "negative_offset")
        .when(F.col("start_offset").isNull(), "malformed")
        .when(F.col("_listed").isNull(), "unknown_partition")
    )
    staged = parsed.withColumn("_status", base_status)
    later = Window.partitionBy("spec_id", "partition").orderBy(F.col("pos").desc())
    candidate = staged.where(F.col("_status").isNull()).withColumn(
        "_last", F.row_number().over(later) == 1
    ).select("spec_id", "pos", "_last")
    return (
        staged.join(candidate, ["spec_id", "pos"], "left")
        .withColumn(
            "status",
            F.coalesce(F.col("_status"), F.when(F.col("_last"), "kept").otherwise("repeated")),
        )
        .drop("_entry", "_listed", "_status", "_last")
    )


def kept_positions(specs: DataFrame, partitions: DataFrame) -> DataFrame:
    """One row per spec and kept partition with its start offset (later entries win)."""
    return (
        spec_entries(specs, partitions)
        .where(F.col("status") == "kept")
        .select("spec_id", "group_id", "topic", "partition", "start_offset")
    )


def spec_validation(specs: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per spec: entry counts by outcome, whether it is empty and whether it ends with ';'."""
    entries = spec_entries(specs, partitions)
    counts = entries.groupBy("spec_id").agg(
        F.count(F.lit(1)).cast("int").alias("entries"),
        *[
            F.count(F.when(F.col("status") == s, True)).cast("int").alias(s)
            for s in ("kept", "malformed", "negative_offset", "unknown_partition", "repeated")
        ],
    )
    trimmed = F.trim(F.col("spec"))
    return (
        specs.select("spec_id", "spec")
        .join(counts, ["spec_id"], "left")
        .select(
            "spec_id",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
              ("entries", "kept", "malformed", "negative_offset", "unknown_partition", "repeated")],
            (F.col("spec").isNull() | (trimmed == "")).alias("empty"),
            trimmed.endswith(";").alias("trailing_separator"),
        )
    )
