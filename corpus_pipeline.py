"""Prepare a training corpus from raw documents, in five stages.

Poor documents are dropped, one document of each near-duplicate group is kept,
personal data is redacted, sources are mixed to target weights, and the result
is encoded to token ids. Each stage is a function of (spark, docs, data_dir),
where ``docs`` is what the stage before it kept. Columns that a stage does not
know are handed on as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.llm.bpe import encode_documents
from crustflow.llm.jobs import QUALITY_THRESHOLD, quality_model, tokenizer_path
from crustflow.llm.line_quality import keep_good
from crustflow.llm.mixing import emit_copies, mix_sources
from crustflow.llm.pii import find_personal_data, redact
from crustflow.llm.simhash import fingerprints, near_duplicates
from crustflow.llm.support import Scratch, packed, read_table, word_count


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line model scores at the threshold or above."""
    return keep_good(docs, quality_model(spark, data_dir), QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near-duplicates.

    Rows are told apart by a key of their own, as ids can repeat or be NULL.
    Of rows with the same id the first one stays; a NULL id comes after all others.
    """
    # stored, so that each row has the same key in every read
    numbered = packed(docs, "doc_id", "text").withColumn("key", F.monotonically_increasing_id())
    keyed = Scratch(spark, "near-duplicates").keep(numbered, "rows")
    groups = near_duplicates(fingerprints(keyed, shingle=4, doc_id="key"), radius=4)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = (
        groups.select(F.col("doc_id").alias("key"), "component_id")
        .join(keyed.select("key", "doc_id"), "key")
        .groupBy("component_id")
        .agg(F.min(place).alias("first"))
    )
    return keyed.join(first.select("first.key"), "key", "left_semi").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    found = find_personal_data(packed(docs, "text"), output="spans").withColumn("text", redact(F.col("text"), F.col("spans")))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return found.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeated ones appear as repeated rows."""
    rows = packed(docs, "doc_id", "source", "text")
    return emit_copies(mix_sources(rows, word_count(F.col("text"))), ["row"]).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, with their number."""
    encoded = encode_documents(docs, tokenizer_path())
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", redact_personal_data),
    ("mixing sources to target weights", mix_to_weights),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one reads it."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
