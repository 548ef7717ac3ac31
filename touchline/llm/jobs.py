"""Jobs over a folder of tables: ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``labels``.

Each takes (spark, data_dir) and returns a DataFrame. The tokenizer's file is looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    exact_dedup,
    language_id as languages,
    line_dedup,
    near_dedup,
    perplexity_rules,
    retrieval_packing,
    site_quality as sites,
    source_mix,
    substring_dedup,
    token_counts as tokens,
    web_archives as archives,
)
from touchline.session import new_work_folder


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document and web page is good, given its text, its host and the part of the host it is in.

    Pages have a page_id; the first folder of their path is their part of the host. Documents have a doc_id and no address.
    Their source stands for the host, their language for the part.
    """

    @F.pandas_udf("string")
    def visible(pages: pd.Series) -> pd.Series:
        return pages.map(languages.visible_text)

    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        F.lit(None).cast("long").alias("doc_id"),
        "page_id",
        visible("html").alias("text"),
        _host("url").alias("host"),
        F.regexp_extract("url", r"^[^:]*://[^/?#]*/([^/?#]*)/", 1).alias("part"),
    )
    docs = documents(spark, data_dir).select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("source").alias("host"), F.col("lang").alias("part")
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return sites.judge_quality(docs.unionByName(pages), labels, site="host", section="part", ids=("doc_id", "page_id"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    return substring_dedup.drop_repeated_strings(documents(spark, data_dir)).drop("kept_bytes")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and web page.

    Documents have a doc_id and take their source for a host. Pages have a page_id; they bring the language
    that their markup declares, and their address.
    """
    docs = documents(spark, data_dir)
    nothing = F.lit(None).cast("string")
    host = _host("url")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        F.lit(None).cast("long").alias("doc_id"),
        "page_id",
        nothing.alias("text"),
        F.col("html").alias("page"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
        F.nullif(declared, F.lit("")).alias("declared"),
    )
    rows = docs.select(
        "doc_id",
        F.lit(None).cast("long").alias("page_id"),
        "text",
        nothing.alias("page"),
        F.col("source").alias("host"),
        nothing.alias("suffix"),
        nothing.alias("declared"),
    ).unionByName(pages)
    found = languages.identify_language(rows, docs)
    return found.select("doc_id", "page_id", F.col("lang_found").alias("lang"), "probability", "text_lang", "declared", "host")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which of them stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, and which of them stays."""
    return near_dedup.near_duplicates(documents(spark, data_dir))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines that an earlier document has."""
    return line_dedup.drop_shared_lines(documents(spark, data_dir)).drop("text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and verdict for each document."""
    return perplexity_rules.apply_quality_rules(documents(spark, data_dir))


def source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, with its source's size and target."""
    return source_mix.mix_sources(documents(spark, data_dir)).drop("text_hash", "source")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return tokens.count_tokens(documents(spark, data_dir), tokenizer_path())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return retrieval_packing.pack_documents(documents(spark, data_dir), tokenizer_path())


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives that hold each payload once, and list the records read back from them."""
    folder = new_work_folder(spark, "web-archives")
    archives.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, date="2027-01-10T06:00:00Z")
    records = archives.read_archives(spark, folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")
