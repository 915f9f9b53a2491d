"""Clean and tokenise a corpus: each stage works on what the one before it kept.

``run`` applies the stages to the ``documents`` table and writes each result
as Parquet under the shared work folder before the next stage reads it, so a
lost executor never costs more than the stage at hand.

    language    documents without a recognisable language go
    duplicates  of each group of near duplicates one document stays
    privacy     personal values and secrets become pseudonyms
    mixture     sources are repeated or thinned to their target weights
    pieces      texts become SentencePiece ids, with the text they decode to
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.llm.jobs import PSEUDONYM_KEY, vocabulary
from laurel.llm.language_id import UNDETERMINED, identify_language, learn_languages
from laurel.llm.mixing import repeat_as_mixed
from laurel.llm.pieces import encode_and_decode
from laurel.llm.pseudonyms import pseudonymise
from laurel.llm.shingle_join import keep_one_of_each_group
from laurel.session import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    model = learn_languages(docs, vocabulary())
    told = identify_language(docs, model, label="_language", score="_sure")
    # Without any labelled document there is no language to tell, and nothing to reject by.
    told = told.where(F.col("_language") != UNDETERMINED) if model.languages else told
    return told.select([F.col(f"`{c}`") for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each_group(docs, words=5, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values and secrets by pseudonyms."""
    return pseudonymise(docs, PSEUDONYM_KEY)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target."""
    return repeat_as_mixed(docs)


def in_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids and the text they decode to."""
    return encode_and_decode(docs, vocabulary()).drop("text").withColumnRenamed("decoded", "text")


STAGES = [
    ("language", known_language),
    ("duplicates", without_near_duplicates),
    ("privacy", without_personal_data),
    ("mixture", mixed_to_weights),
    ("pieces", in_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
