"""From raw documents to packed training sequences.

Toxic documents go first, then all but one of each group of near copies; personal data in the rest is
replaced, and the texts are encoded and packed. Every stage takes (spark, docs, tables folder) and
returns the next stage's documents with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jaccard import join_similar
from tessera.llm.packing import pack_documents
from tessera.llm.surrogates import replace_entities
from tessera.llm.tokens import tokenizer_file
from tessera.llm.toxicity import labelled_documents, learn_grammar, score_texts
from tessera.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a grammar learned from ``labels`` scores under one half."""
    grammar = learn_grammar(labelled_documents(spark, docs, tables))
    # The documents may have a column ``score`` of their own.
    return score_texts(docs, grammar, into="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, the one of least ``doc_id``, of each group whose 5-word n-grams overlap by 0.8 or more."""
    copies = join_similar(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    replaced = replace_entities(docs, into="_entities")
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents, placed in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
