"""The corpus operators over whole tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, embeddings, langid, metric_tree, mixing, quality, simhash, token_files, toxicity, url_rules
from tessera.llm import vector_codes as codes
from tessera.llm.common import held_out, saved
from tessera.session import new_folder
from tessera.sources.tables import read_table

# Which sites a crawl may keep, by host and path prefix.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model trained on the labelled ones that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_texts(docs, model, ["doc_id", held_out("doc_id").alias("held_out")])
    return scored.withColumn("predicted", toxicity.predicted())


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts, repetition and the quality verdict of every document."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.judge_texts(docs, quality.train(docs, read_table(spark, sf_dir, "labels")), ["doc_id"])


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of 0.95 or more."""
    return embeddings.find_near_vectors(read_table(spark, sf_dir, "embeddings"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix takes each document."""
    return mixing.mix(read_table(spark, sf_dir, "documents"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, sf_dir, "documents")
    return langid.identify(docs, langid.train(docs), ["doc_id", held_out("doc_id").alias("held_out")])


def near_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints, as hexadecimal digits, and groups of near duplicates."""
    found = simhash.find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether a crawl may keep each page, by its URL."""
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages"), SITE_RULES)


def token_file_index(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and return where each lies in them, with a checksum of its ids."""
    folder = new_folder(spark, "token-files")
    with open(_tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder, file.read())
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    return bpe.encode_and_decode(read_table(spark, sf_dir, "documents"), ranks, ["doc_id"]).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every vector whose id is divisible by 20."""
    return metric_tree.best_matches(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all vectors, their errors and those of each label, with a digest of the codebooks."""
    coded, books = codes.compress_vectors(read_table(spark, sf_dir, "embeddings"), ["vec_id", "label"])
    coded = saved(coded, "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("_label_")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("_label_"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"),
    )
