"""The operators applied to the tables of a folder.

Each function takes a SparkSession and the folder that holds `documents`,
`labels`, `benchmark` and `pages`, and returns a DataFrame.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewise.llm import alignment, contamination, host_rules, licenses, lines, merkle, mixing, near_duplicates, ngram_join, packing, token_files, toxicity, url_filters
from drivewise.sources.tables import read_table

#: Addresses that may or may not be used: host and start of the path.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: The id that closes documents in token files of the word vocabulary.
END_OF_TEXT = 49407


def word_vocabulary() -> str:
    """The tokenizer file that drops white space, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(parts: int) -> Column:
    """A fixed split of documents by id into `parts` parts."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels").where(fold(3) != 1))
    return toxicity.score(docs, model).select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, found in flat token files."""
    return token_files.document_tokens(read_table(spark, tables_dir, "documents"), word_vocabulary(), END_OF_TEXT)


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of its source."""
    return host_rules.judge(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from nine tenths of them."""
    trained = F.coalesce(fold(10) != 0, F.lit(True))
    scores = mixing.score(read_table(spark, tables_dir, "documents"), trained)
    return scores.select("doc_id", (~F.coalesce(fold(10) != 0, F.lit(True))).alias("held_out"), *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates.group(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contamination.find(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page."""
    return url_filters.judge(read_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that are repeated, exactly or nearly, in the corpus."""
    return lines.deduplicate(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), word_vocabulary())


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by shared runs of four words, without a missed link."""
    return ngram_join.group(read_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return alignment.align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document against the dataset's manifest, a fifth of them received with their capitals lost."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(fold(5) == 0, lowered).otherwise(F.col("text"))
    return merkle.verify(read_table(spark, tables_dir, "documents"), received)
