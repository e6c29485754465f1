"""Explicit schemas and readers for the input tables.

Every table is read with its declared schema, never inferred, so a column that
is missing or mistyped in a file fails loudly instead of changing a result.
Tables are stored as Parquet, one dataset per table, under a data folder:
``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

TOPIC_PARTITIONS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("leader_id", T.IntegerType()),
    T.StructField("replicas", T.IntegerType()),
])

CONSUMER_GROUPS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("protocol_type", T.StringType()),
    T.StructField("coordinator_id", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("commit_seq", T.LongType()),
    T.StructField("txn_state", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

BROKER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("append_seq", T.LongType()),
    T.StructField("appended_at", T.TimestampType()),
])

ASSIGNMENT = T.ArrayType(T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
]))

GROUP_MEMBERS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("client_host", T.StringType()),
    T.StructField("assignment", ASSIGNMENT),
])

OFFSET_FETCH_ERRORS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("error", T.StringType()),
])

HANDOFF_SPECS = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("spec", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

TRIP_LOADS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("trip_distance", T.FloatType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RUN_VARIABLES = T.StructType([
    T.StructField("parallelism", T.IntegerType()),
    T.StructField("taskmanager_slots", T.IntegerType()),
    T.StructField("source_rate_rps", T.LongType()),
    T.StructField("payload_bytes", T.IntegerType()),
    T.StructField("key_cardinality", T.LongType()),
    T.StructField("key_skew_mode", T.StringType()),
    T.StructField("checkpoint_interval_ms", T.LongType()),
    T.StructField("checkpoint_unaligned", T.BooleanType()),
    T.StructField("state_backend", T.StringType()),
    T.StructField("run_warmup_sec", T.IntegerType()),
    T.StructField("run_measurement_sec", T.IntegerType()),
    T.StructField("run_repetitions", T.IntegerType()),
])

BENCH_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("engine_version", T.StringType()),
    T.StructField("workload_id", T.StringType()),
    T.StructField("profile_id", T.StringType()),
    T.StructField("notes_ref", T.StringType()),
    T.StructField("variables", RUN_VARIABLES),
])

BENCH_SAMPLES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("elapsed_sec", T.LongType()),
    T.StructField("window_sec", T.IntegerType()),
    T.StructField("records_in", T.LongType()),
    T.StructField("records_out", T.LongType()),
    T.StructField("checkpoint_ms", T.LongType()),
    T.StructField("alignment_ms", T.LongType()),
    T.StructField("failed_checkpoints", T.IntegerType()),
    T.StructField("backpressured_ms", T.LongType()),
    T.StructField("busy_ms", T.LongType()),
    T.StructField("idle_ms", T.LongType()),
    T.StructField("cpu", T.DoubleType()),
    T.StructField("heap_bytes", T.LongType()),
    T.StructField("offheap_bytes", T.LongType()),
])

BENCH_LATENCIES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("elapsed_sec", T.LongType()),
    T.StructField("latency_ms", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "log_records": LOG_RECORDS,
    "topic_partitions": TOPIC_PARTITIONS,
    "consumer_groups": CONSUMER_GROUPS,
    "offset_commits": OFFSET_COMMITS,
    "broker_commits": BROKER_COMMITS,
    "group_members": GROUP_MEMBERS,
    "offset_fetch_errors": OFFSET_FETCH_ERRORS,
    "handoff_specs": HANDOFF_SPECS,
    "trip_loads": TRIP_LOADS,
    "bench_runs": BENCH_RUNS,
    "bench_samples": BENCH_SAMPLES,
    "bench_latencies": BENCH_LATENCIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one input table as a stream, whether it is one file or a folder of part files.

    New part files of a folder are picked up. The streaming file source takes a
    single file only through a pattern, so the path is written as one that
    matches just this table. Fails at once when the table is missing.
    """
    spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def read_folder_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet part files as a stream (new files are picked up)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a job has appended to a folder so far; no rows while the folder doesn't exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
