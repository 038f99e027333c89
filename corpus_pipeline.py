"""From raw documents to packed training sequences, one stage after another.

Each stage gets the documents that the one before it kept. Its result is written
as Parquet and read again, so a failure never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.language import UNDETERMINED, identify_languages, language_profiles
from eventlens.llm.line_dedup import drop_shared_lines
from eventlens.llm.near_dup import near_duplicates
from eventlens.llm.packing import pack, token_pieces
from eventlens.llm.quality import score_quality, train_quality
from eventlens.llm.queries import table
from eventlens.llm.storage import materialize

# Texts in a known language score 0.35 and more; other writing shares hardly any n-gram.
LEAST_LANGUAGE_SCORE = 0.2
# Workers also serve the other stages, so the tokeniser may not fill their memory with words.
CACHED_WORDS = 50_000


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones are in.

    Without any labelled text, only documents without letters are dropped.
    """
    lettered = F.col("text").rlike(r"\p{L}")
    if docs.where(lettered & F.col("lang").isNotNull()).isEmpty():
        return docs.where(lettered)
    found = identify_languages(docs, language_profiles(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely junk than not."""
    model = train_quality(docs, table(spark, data_dir, "labels"))
    return score_quality(docs, model).where("good").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many documents share, and bring ``n_chars`` up to date."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack(token_pieces(docs, cached_words=CACHED_WORDS))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("shared lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
