"""Entry points of the corpus operators: one function ``(spark, data_dir) -> DataFrame`` per job.

Each reads its whole table from ``data_dir`` and runs one operator with its
production settings. Vocabulary files come from the folder that the
environment variable ``TOKENIZER_DIR`` names, and the key of pseudonyms from
``PSEUDONYM_KEY``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.llm import url_filter
from laurel.llm.collocations import collocations
from laurel.llm.language_id import identify_language, learn_languages
from laurel.llm.language_model import score_documents
from laurel.llm.mixing import mix_sources, word_count
from laurel.llm.near_vectors import near_duplicate_vectors
from laurel.llm.nearest import nearest_neighbours
from laurel.llm.packing import cut_documents, pack
from laurel.llm.passages import remove_repeated_passages
from laurel.llm.pieces import encode_and_decode
from laurel.llm.pseudonyms import pseudonymise
from laurel.llm.shingle_join import near_duplicate_documents
from laurel.llm.whitening import whiten

PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "replace this key")
URL_RULES = (url_filter.Rule(url_filter.BLOCK, "net", "/"), url_filter.Rule(url_filter.ALLOW, "example.net", "/en/"),
             url_filter.Rule(url_filter.BLOCK, "example.com", "/de/"), url_filter.Rule(url_filter.ALLOW, "org", "/fr/"))


def vocabulary() -> str:
    """Path of the SentencePiece vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    left = remove_repeated_passages(_read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with their number of near duplicates and the group they belong to."""
    return near_duplicate_vectors(_read(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = _read(spark, data_dir, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal values and secrets replaced by format-preserving pseudonyms."""
    return pseudonymise(_read(spark, data_dir, "documents"), PSEUDONYM_KEY, found="n_values")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by shared four-word shingles, at 85 % similarity."""
    return near_duplicate_documents(_read(spark, data_dir, "documents"), words=4, percent=85)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from four fifths of them."""
    scored = score_documents(_read(spark, data_dir, "documents"), _fold(5) != 1)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = encode_and_decode(_read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by rules and, where none fits, by a trained classifier."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.example_labels(spark))
    return url_filter.judge(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "unwanted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out), vocabulary())
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def strong_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in every language."""
    return collocations(_read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their eight directions of largest variance, each scaled to variance one.

    Components become whole numbers first (1024 steps to the unit, moved by
    100,000), which makes all sums exact.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = _read(spark, data_dir, "embeddings").where(finite)
    return whiten(rows.select("vec_id", whole.alias("vector")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1,024 tokens."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_documents(_read(spark, data_dir, "documents"), vocabulary_file)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
