"""The text operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.llm.alignment import align_tokenizers
from crustflow.llm.bpe import decode_documents, encode_documents
from crustflow.llm.embeddings import near_duplicate_vectors
from crustflow.llm.language import identify_languages, learn_languages
from crustflow.llm.line_quality import LineModel, score_quality, train_on
from crustflow.llm.manifest import fold_witness, merkle_manifest, record_digest, witness_digest
from crustflow.llm.mixing import mix_sources
from crustflow.llm.outliers import reject_outliers, text_statistics
from crustflow.llm.passages import remove_repeats
from crustflow.llm.pii import BASE_KINDS, find_personal_data
from crustflow.llm.simhash import fingerprints, near_duplicates
from crustflow.llm.support import read_table, word_count
from crustflow.llm.urls import UrlRule, filter_urls


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix to target weights takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, word_count(F.col("text")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    path = tokenizer_path()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), path)
    return decode_documents(encoded, path).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    prints = fingerprints(read_table(spark, data_dir, "documents"), shingle=4)
    return near_duplicates(prints, radius=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


URL_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is allowed, by rule or else by the address model."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether plain rules and its group's robust estimate keep it."""
    statistics = text_statistics(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return reject_outliers(statistics, failed).drop("lang", "source")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[of_kind(k) for k in BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


QUALITY_THRESHOLD = 0.7


def _held_out() -> Column:
    """Every fourth document by checksum of its id; never used for training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def quality_model(spark: SparkSession, data_dir: str) -> LineModel:
    """The line model trained on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return train_on(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    scored = score_quality(read_table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every repeated string of 200 bytes takes from each document and leaves of it."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda acc, r: acc + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the smallest id of a group is kept."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), cosine_at_least=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of all documents by language, proved on a copy in which every third text lost its capitals.

    ``verified`` tells whether the copy's record still leads to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = record_digest([*fields[:-1], F.translate("text", CAPITALS, CAPITALS.lower())])
    rows = docs.select("doc_id", "lang", record_digest(fields).alias("leaf"), altered.alias("altered")).withColumn(
        "copy", F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.col("altered")).otherwise(F.col("leaf"))
    )
    proved = merkle_manifest(rows.drop("altered"), digest="leaf", part="lang", order="doc_id")
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        witness_digest(F.col("witness")).alias("proof_sha256"),
        fold_witness(F.col("copy"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    found = identify_languages(docs.drop("lang"), learn_languages(docs.filter(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary align in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return align_tokenizers(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
