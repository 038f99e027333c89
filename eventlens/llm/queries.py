"""The corpus operators applied to the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.byte_bpe import decode_texts, encode_texts
from eventlens.llm.exact_dedup import exact_duplicates
from eventlens.llm.language import identify_languages, language_profiles
from eventlens.llm.licenses import scan_licenses
from eventlens.llm.line_dedup import drop_shared_lines
from eventlens.llm.near_dup import near_duplicates
from eventlens.llm.ngram_model import score_texts, train_ngrams, word_scores
from eventlens.llm.packing import pack, token_pieces
from eventlens.llm.piece_bpe import decode_pieces, encode_pieces
from eventlens.llm.quality import score_quality, train_quality
from eventlens.llm.target_sampling import sample_like
from eventlens.llm.vector_dedup import near_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold from 0, fixed by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of them stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where(fold("doc_id", 3) != 1))
    return (identify_languages(docs, profiles)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses as boilerplate, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, and of the text decoded from its tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_texts(encode_texts(docs).select("doc_id", "ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    pieces = token_pieces(table(spark, data_dir, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labelled ones and from unlabelled neighbours."""
    docs = table(spark, data_dir, "documents")
    model = train_quality(docs, table(spark, data_dir, "labels"))
    return score_quality(docs, model).select("doc_id", "quality_score", "good")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is to a language model learnt from nine tenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_ngrams(docs.where(fold("doc_id", 10) != 0))
    return word_scores(score_texts(docs, model), model).select(
        "doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label that point the same way."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices found in the documents."""
    return scan_licenses(table(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn by likeness to the benchmark texts, beside the others."""
    return sample_like(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of every document's SentencePiece tokens, and of the text decoded from them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_pieces(encode_pieces(docs).select("doc_id", "ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
