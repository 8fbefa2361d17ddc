"""Training-data operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    cover_tree, jaccard_join, language_id, language_model, lexical_search, mixing, nearest, packing, quality_rules,
    suffix_dedup, token_counts, token_files,
)
from ledgerline.llm.encoding import tokenizer_file
from ledgerline.session import run_dir
from ledgerline.sources.tables import read_table


def quality_rules_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its text measures, whether it fails the basic length and repetition limits, and whether it is kept."""
    docs = read_table(spark, tables, "documents")
    judged = quality_rules.apply_rules(quality_rules.text_measures(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "failed_rules",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many words the mix takes of it, next to its source's size and target."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.with_copies(docs).select(
        "doc_id", "size", F.col("source_size").cast("bigint").alias("source_size"), "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies",
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Places of all document pieces in training sequences of 2048 tokens."""
    docs = read_table(spark, tables, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids to files, and describe each document as read back from them."""
    path = run_dir(spark, "token_ids")
    token_files.write_token_files(read_table(spark, tables, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokens_per_section(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each line of each document, counted on the document as a whole."""
    docs = read_table(spark, tables, "documents")
    return token_counts.section_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is marked as held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    models = language_id.train_languages(docs.filter("NOT held_out"))
    return language_id.predict_languages(docs.select("doc_id", "text", "held_out"), models).select(
        "doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector, among all vectors."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20)


def language_model_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether it is low enough to keep it."""
    trusted = read_table(spark, tables, "labels").filter("quality = 1")
    return language_model.classify_quality(read_table(spark, tables, "documents"), trusted)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents that share at least 85 percent of their four-word shingles, over any number of links."""
    return jaccard_join.JaccardJoin(read_table(spark, tables, "documents"), words=4, percent=85).classes()


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: bytes in passages of 100 bytes or more that occurred earlier, and a checksum of the rest."""
    return suffix_dedup.removal_report(read_table(spark, tables, "documents"))


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Per embedding: how many others of its label have a cosine of 0.93 or more with it, and the group they form."""
    return cover_tree.link_vectors(read_table(spark, tables, "embeddings"), 0.93)


def best_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark text best."""
    return lexical_search.search_documents(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), 50)
