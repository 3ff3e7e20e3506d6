"""The corpus operators applied to a folder of tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.balanced_packing import packed_documents
from footfall.llm.bloom_dedup import exact_duplicates
from footfall.llm.clause_grammar import toxicity
from footfall.llm.collocations import collocations
from footfall.llm.common import mapped, table
from footfall.llm.context_tree import model_scores
from footfall.llm.credential_grammar import find_secrets, joined
from footfall.llm.line_chunks import without_repeated_chunks
from footfall.llm.main_text import main_texts
from footfall.llm.robust_outliers import quality_verdicts
from footfall.llm.segment_sampling import sampled_segmentations
from footfall.llm.signature_join import near_duplicates
from footfall.llm.token_archive import read_archive, write_archive
from footfall.session import scratch_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Whether a document is in the held-out one of so many folds by its ID; without an ID it isn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a context tree learned from nine tenths of them."""
    return model_scores(table(spark, tables_dir, "documents"), _fold(10))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, fixed rules and robust outlier verdict of every document."""
    return quality_verdicts(table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and which document of each stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sets of four-word shingles that are 80 % alike."""
    return near_duplicates(table(spark, tables_dir, "documents"), width=4, percent=80)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document; the digest covers the fixed patterns' finds."""
    found = find_secrets(table(spark, tables_dir, "documents"))

    def rows(batch):
        spans = [[(s["start"], s["kind"], s["end"]) for s in own] for own in batch["secrets"]]
        return {"doc_id": batch["doc_id"], "spans": [joined(own) for own in spans], "base": [joined([s for s in own if s[1] != "format"]) for own in spans]}

    count = {f"n_{kind}": F.size(F.filter(F.split("spans", ","), lambda s: s.startswith(kind + ":"))).cast("long") for kind in ("assign", "access", "hex")}
    return (mapped(found, rows, "doc_id bigint, spans string, base string")
            .select("doc_id", *(c.alias(n) for n, c in count.items()), F.sha2("base", 256).alias("base_sha256"), "spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as byte-level token IDs, packed into sequences of 1024."""
    return packed_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def archived_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token archive and return what reading it gives for each."""
    path = scratch_path(spark, "token-archive")
    write_archive(table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    return toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), _fold(5))


def documents_without_repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the multi-line passages that an earlier document has."""
    return without_repeated_chunks(table(spark, tables_dir, "documents"))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, for subword regularisation in training."""
    return sampled_segmentations(table(spark, tables_dir, "documents"), ["doc_id"], tokenizer_file("piece_bpe_32k.model"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    return collocations(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return main_texts(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
