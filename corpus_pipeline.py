"""Turns raw documents into a tokenized training mix.

Each stage reads what the one before has kept.  All but the last return the
columns of the ``documents`` table: ``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, line_dedup, mixing, queries, simhash
from tessera.llm.staging import stage, stage_last
from tessera.sources import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages or have no
    letters; a missing language is filled in.  If no language can be learned
    because nothing is labelled, all documents with a letter stay as they are."""
    docs = docs.select(*COLUMNS)
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict_languages(docs, model, keep=COLUMNS)
    return found.where("NOT rejected").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents share; ``n_chars`` is counted anew."""
    kept = line_dedup.drop_common_lines(docs, keep=COLUMNS)
    return kept.withColumns({"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}).select(*COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = simhash.near_duplicates(docs, words=3, max_bits=2)
    dropped = stage(found.where("component_id < doc_id").select("doc_id"), "near-copies")
    return docs.select(*COLUMNS).join(dropped, "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources have their target sizes."""
    return mixing.mix(docs.select(*COLUMNS))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document of the mix."""
    return queries.token_digests(docs)


STAGES = [
    ("language", known_languages),
    ("lines", without_common_lines),
    ("near copies", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder.  What a stage has
    written is deleted when the next one is done."""

    def after(stages: int) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        name, step = STAGES[stages - 1]
        return stage_last(spark, lambda: step(spark, after(stages - 1), sf_dir), name.replace(" ", "-"))

    return STAGES[-1][1](spark, after(len(STAGES) - 1), sf_dir)
