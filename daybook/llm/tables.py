"""Reading the corpus tables and the shared folder that holds intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import work_dir


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents``: one row per document, with doc_id and text."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` (long) and ``text``, where a null text counts as empty."""
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )


def settled(df: DataFrame) -> DataFrame:
    """The same rows, stored once in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation
    of what came before.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()
