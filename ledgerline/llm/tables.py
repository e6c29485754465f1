"""Reading corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_work_dir
from ledgerline.sources.tables import table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"
PAGES = "page_id long, url string, html string"
LABELS = "doc_id long, quality int, toxic int"
CONVERSATIONS = "conv_id long, turn long, role string, text string"
BENCHMARK = "item_id long, text string"

SCHEMAS = {
    "documents": DOCUMENTS,
    "embeddings": EMBEDDINGS,
    "pages": PAGES,
    "labels": LABELS,
    "conversations": CONVERSATIONS,
    "benchmark": BENCHMARK,
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new folder that all executors share and read it back.

    This cuts the lineage and keeps what has been computed when executors are lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
