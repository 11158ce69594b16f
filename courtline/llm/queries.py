"""Jobs that apply the operators of this package to the tables of a source folder.

Each takes ``(spark, source_dir)``. Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import centroids, graph_index, language, line_dedup, mixing, near_dup, packing, ppm, quality, sentence_pieces, threshold_topk, tokens
from courtline.session import write_through
from courtline.sources.parquet import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_token_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenise all documents into one ordered token table and return each document's place and checksum from it."""
    return tokens.tokenize_to_table(read_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=2)


def run_packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concatenate all documents' tokens and cut them into sequences of 2,048; one row per piece of a document."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)


def run_language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a byte model and a word baseline learnt from six sevenths of them."""
    return ppm.score_documents(read_table(spark, source_dir, "documents"), held_out="crc32(cast(doc_id AS string)) % 7 = 2")


def run_mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all sources by the square root of their size: every copy of a document, in training order."""
    docs = read_table(spark, source_dir, "documents")
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def run_documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have too."""
    return line_dedup.remove_repeated_passages(read_table(spark, source_dir, "documents"))


def run_near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_dup.near_duplicate_classes(read_table(spark, source_dir, "documents"))


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality after learning from the labels of four fifths of them."""
    held_out = F.expr("coalesce(crc32(cast(doc_id AS string)) % 5 = 0, false)")
    measured = write_through(quality.document_statistics(read_table(spark, source_dir, "documents")), "document-statistics")
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality_model(measured.where(~held_out).join(labels, "doc_id"))
    scored = quality.score_quality(measured, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language after learning from a sample of three quarters of them."""
    held_out = F.expr("coalesce(crc32(cast(doc_id AS string)) % 4 = 2, false)")
    docs = read_table(spark, source_dir, "documents")
    model = language.train_language_model(docs.where(~held_out))
    found = language.predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def run_nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    return graph_index.search_index(graph_index.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)


def run_highest_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 embeddings with the highest integer inner products for every fiftieth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    return threshold_topk.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def run_piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece vocabulary, decode them again, and return digests of both."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(read_table(spark, source_dir, "documents"), model), model)
    digests = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), *digests)


def run_embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster all embeddings around 16 centroids and return each vector's cluster and how tight the clusters are."""
    found = centroids.cluster_vectors(read_table(spark, source_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
