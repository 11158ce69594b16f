"""Turn a folder of raw documents into packed training sequences.

The stages drop documents of no known language, cut passages that repeat across documents, keep one document of each group of
near-duplicates, mix the sources by the square root of their size, and pack the result. Each stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import language, line_dedup, mixing, near_dup, packing
from courtline.llm.queries import tokenizer_path
from courtline.session import write_through
from courtline.sources.parquet import read_table


#: Columns that operators add. A column of the documents with such a name is set aside meanwhile.
ADDED = ("lang_pred", "score", "accepted", "doc_key", "removed_passages", "removed_bytes", "copy")


def _set_aside(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({name: f"own_{name}" for name in ADDED if name in docs.columns})


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their own names."""
    return result.select([F.col(f"own_{name}").alias(name) if name in ADDED else F.col(name) for name in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the model, learnt from the labelled ones, rejects; texts without letters go too."""
    found = language.predict_language(_set_aside(docs), language.train_language_model(docs))
    return _restored(found.where("accepted"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; a document with nothing else goes."""
    cut = line_dedup.remove_repeated_passages(_set_aside(docs)).where("removed_passages = 0 OR text <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_passages") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return _restored(cut, docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_dup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more, and shuffle all."""
    return _restored(mixing.mix_sources(_set_aside(docs), mixing.repetition_rates(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and lay them out in sequences of 2,048 tokens."""
    return packing.sequences(packing.token_run(docs, tokenizer_path("word_bpe_49k.json"), end_id=1))


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", cut_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences: sequence_id and ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
