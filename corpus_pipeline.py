"""Pipeline from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)`` and returns the
documents that go on, with their columns as they came; the last returns the packed pieces.
``run`` applies them to the ``documents`` table and stores each stage's result before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.balanced_packing import packed_documents
from footfall.llm.bloom_dedup import exact_duplicates
from footfall.llm.common import stored, table
from footfall.llm.credential_grammar import mask_secrets
from footfall.llm.queries import tokenizer_file
from footfall.llm.robust_outliers import quality_verdicts
from footfall.llm.signature_join import near_duplicates


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` (NULL included) has a kept verdict."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias("kept_doc_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_doc_id"]), "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or lie far from their language and source."""
    return _only(docs, quality_verdicts(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of each document that is repeated."""
    verdicts = stored(exact_duplicates(docs), "copies")
    kept = _only(docs, verdicts)
    if verdicts.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles that are 80 % alike."""
    return _only(docs, near_duplicates(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows the text."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into full sequences of 1024."""
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
