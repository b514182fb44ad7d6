"""The corpus operators over the tables of a folder, as functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import session
from skyfold.llm import compression, decontaminate, language, line_dedup, mixing, phrases, quality, set_join, token_files, toxicity
from skyfold.sources.tables import read_table

#: Tokenizer file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2
#: Shares of the tokens, and the mix's size relative to the corpus: somewhat more than
#: all clean text, less of the rest.
TARGETS, BUDGET = {"clean": 0.9, "low_quality": 0.04, "toxic": 0.06}, 1.25


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, compression ratios and verdict of every document."""
    return compression.quality_rules(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def best_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return phrases.top_phrases(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_language(documents(spark, tables_dir))


def tokenizer_json(folder: str | None = None) -> str:
    """Text of the tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's place and check sum, read back."""
    path = session.new_work_dir(spark, "token-files")
    return token_files.read_documents(token_files.write_token_files(documents(spark, tables_dir), path, tokenizer_json(), END_ID))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return set_join.near_duplicates(documents(spark, tables_dir))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that nearly equal an earlier one."""
    return line_dedup.dedup_lines(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain of each labelled document: toxic, low_quality or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "clean")
    return read_table(spark, tables_dir, "labels").select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should occur in the training mix."""
    return mixing.mixing_rates(documents(spark, tables_dir), labelled_domains(spark, tables_dir), TARGETS, BUDGET)
