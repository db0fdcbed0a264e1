"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept.  ``run`` stores every stage's
result in the shared work folder and reads it again, so a lost executor never costs
more than the stage at hand.

    quality     documents that fail the quality rules go
    lines       lines that repeat an earlier line go; a near duplicate of one earlier
                document stays whole, as the next stage removes it
    duplicates  one document of each group of near duplicates stays
    secrets     credentials are masked
    packing     documents are cut into sequences of 4096 tokens, next to similar ones
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.jaccard_join import one_of_each_group
from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.packing import pack
from daybook.llm.quality_rules import good_documents
from daybook.llm.secret_scan import mask_secrets
from daybook.llm.tables import read_documents
from daybook.session import work_dir

COPY_SHARE = 0.5  # share of lines from one earlier document from which the two are compared


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with the length of their present text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(remove_repeated_lines(docs, copies=COPY_SHARE).select(docs.columns))


def duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(mask_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("duplicates", duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = read_documents(spark, sf_dir)
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
