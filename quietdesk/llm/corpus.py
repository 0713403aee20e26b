"""Corpus table readers, and the production settings shared by the queries and the pipeline."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32

from quietdesk.llm.decontamination import Decontaminator
from quietdesk.llm.mixing import Mixture
from quietdesk.llm.token_files import read_tokens, write_tokens
from quietdesk.llm.toxicity import ToxicityModel
from quietdesk.llm.url_filter import ALLOW, BLOCK, SiteRule
from quietdesk.operators.skew import rank
from quietdesk.runtime.scratch import ScratchDirectory
from quietdesk.runtime.storage import escape_glob_path

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOKEN_FOLDER_SETTING = "spark.quietdesk.tokenFolder"


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        return self._read("documents")

    def pages(self) -> DataFrame:
        return self._read("pages")

    def decontaminator(self) -> Decontaminator:
        return Decontaminator(self._read("benchmark"))

    def toxicity_model(self) -> ToxicityModel:
        """Fit a toxicity model on the labelled documents, excluding the holdout set."""
        return ToxicityModel.fit(
            self.documents(), self._read("labels").filter(~is_held_out())
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            escape_glob_path(f"{self.folder}/{table}.parquet")
        )


def is_held_out() -> Column:
    """Return whether the document is in the deterministic 25% test split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_rotating_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with the word count of ``docs``, weighting sources 1, 2, 3, 1, ... in name order, nulls last."""
    sources = rank(docs.select("source").distinct(), [asc_nulls_last("source")])
    return Mixture(
        sources.select("source", ((col("rank") - 1) % 3 + 1).alias("weight"))
    )


def write_and_checksum_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token shards, and read back each shard's ``start``, ``n_tokens`` and ``ids_crc32``.

    Shards are written to the new directory set by ``spark.quietdesk.tokenFolder``, or to a scratch directory if unset.
    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    output_dir = (
        spark.conf.get(TOKEN_FOLDER_SETTING, None)
        or ScratchDirectory(spark, "tokens").uri
    )
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_tokens(docs, output_dir, tokenizer_path, END_OF_DOCUMENT_ID)
    return (
        read_tokens(spark, output_dir, as_bytes=True)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
