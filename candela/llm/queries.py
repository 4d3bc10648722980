"""The corpus operators applied to whole tables: each function takes the
session and the folder that holds the tables, and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import disclosure, exact_dedup, fingerprints, language, mixing, packing, phrase_index, quality, similarity_join, token_counts, warc, whitening
from candela.llm.common import documents, id_crc
from candela.plans.workspace import Workspace


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the
    labelled ones; ``held_out`` marks the rest, for measuring accuracy."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = id_crc() % 4 == 2
    model = language.fit_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled
    ones; ``held_out`` marks the rest, for measuring accuracy."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = id_crc() % 3 == 1
    model = quality.fit_quality(docs, documents(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    found = exact_dedup.find_copies(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies, at a Jaccard similarity of 0.75."""
    return similarity_join.find_similar(documents(spark, folder))


def pack_token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens, packed into sequences of 1,024."""
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack_documents(documents(spark, folder), ranks, special=packing.END_OF_TEXT)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from the WARC archives that it was written to."""
    path = Workspace(spark, "archives").path("warc")
    warc.write_archives(documents(spark, folder, "pages"), path)
    return warc.read_pages(spark, path)


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data or words that give it away."""
    found = disclosure.find_personal_data(documents(spark, folder))
    base = F.expr(f"filter(spans, s -> s.kind < {disclosure.BASE})")
    names = F.array(*[F.lit(k.removeprefix("secret_")) for k in disclosure.KINDS])
    listed = [F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
              for spans in (base, F.col("spans"))]
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = {k})")).cast("long").alias(f"n_{disclosure.KINDS[k]}") for k in range(disclosure.BASE)]
    return found.select("doc_id", *counts, F.sha2(listed[0], 256).alias("base_sha256"), listed[1].alias("spans"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how much of it stays when the text's
    last third is replaced by the next document's beginning."""
    third = lambda text: F.floor(F.char_length(text) / 3).cast("int")
    edited = lambda text, following: F.concat(F.substring(text, F.lit(1), F.char_length(text) - third(text)), F.substring(following, F.lit(1), third(text)))
    return fingerprints.compare_with_next(documents(spark, folder), edited)


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which all documents are read so that sources come in their target weights."""
    return mixing.mix_sources(documents(spark, folder).select("doc_id", "source"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(documents(spark, folder).select("doc_id", "text"), pieces).select("doc_id", "n_words", "n_tokens")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document gives away, and how many of its words do so."""
    found = phrase_index.find_passages(phrase_index.build_index(documents(spark, folder)), documents(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "passages", F.size("near_items").cast("long").alias("n_near_items"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions in which they vary most."""
    vectors = whitening.on_grid(documents(spark, folder, "embeddings"))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))
