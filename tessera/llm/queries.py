"""The operators run over the tables of a folder, with digests in place of
texts so that results stay small."""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import archive, bpe, codebooks, exact_dedup, language, licenses, line_dedup, mixing, neighbours
from tessera.llm import sharding, simhash, toxicity, whitening
from tessera.llm.staging import stage
from tessera.session import work_path
from tessera.sources import read_table

SHARDS = [f"shard-{i:04}" for i in range(256)]


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, max_bits=2)


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxicity grade of each document, learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    return toxicity.grade_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, folder, "labels")))


def token_digests(docs: DataFrame) -> DataFrame:
    """Number and digest of each document's tokens, and of what they decode to."""
    coded = bpe.encode_documents(docs, bpe.tokenizer_file())
    return coded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`token_digests` of all documents."""
    return token_digests(read_table(spark, folder, "documents"))


def held_out() -> F.Column:
    """True for the quarter of documents that language models do not see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, with a held-out quarter."""
    docs = read_table(spark, folder, "documents")
    found = language.predict_languages(docs, language.fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def license_marks(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    joined = {c: F.array_join(F.array_sort(F.array_distinct(c)), ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and the digest of what it keeps."""
    found = line_dedup.drop_common_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.length("text").alias("text_length"))
    return sharding.place_documents(docs, SHARDS).select("doc_id", "text_length", "slot", "shard")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records read back from the archive."""
    path = work_path(spark, "archives", uuid.uuid4().hex)
    archive.write_archive(read_table(spark, folder, "pages"), path)
    return archive.list_records(spark, path)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each embedding and what compressing costs in accuracy, by
    row and by label."""
    coded, books = codebooks.compress_vectors(read_table(spark, folder, "embeddings"))
    coded = stage(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of each embedding, one row per component."""
    found, rows, model = whitening.whiten_embeddings(read_table(spark, folder, "embeddings"))
    explained = (model.variances / (model.total_variance or 1)).tolist()
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(rows, model)).alias("identity_error"),
    )
