"""The corpus tables, each a Parquet file or folder named ``<table>.parquet`` in one folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build an (id, text hash) key that distinguishes documents with null or duplicate ids."""
    key = F.struct("doc_id", F.xxhash64(null_to_empty("text")))
    # Match the type of a materialized key so that joining to one needs no cast or extra shuffle.
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")
