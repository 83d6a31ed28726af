"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and returns those that it
keeps, with the same columns; the last one returns the pieces of the packed
sequences. ``run`` writes every stage's result to the shared checkpoint folder and
reads it back, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm import jaccard, language, packing, suffixes
from canicule.llm.storage import stored

#: Columns that the removal of repeats adds; the documents' own columns of these names are put aside for it.
RESULTS = ("kept", "n_bytes", "n_removed", "spans")
#: Bytes of text in one batch for a Python step.
BATCH_BYTES = 4 << 20


def hand_over_in_parts(spark: SparkSession) -> None:
    """Give texts to Python steps in small batches: with the default size, each step of a task holds over 100 MB of text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (no text, or no letters in it) and fill in languages that aren't given.

    If no document has a language to learn from, those that aren't given stay null.
    """
    hand_over_in_parts(spark)
    profiles = language.learn_profiles(docs)
    # an empty profile still tells texts with letters from those without
    found = language.identify(docs, profiles or {"": []}).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", F.expr("nullif(lang_pred, '')"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep the one with the smallest id.

    Documents without an id belong to no group and stay, as do those without text.
    """
    hand_over_in_parts(spark)
    groups = jaccard.near_duplicates(docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()))
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut byte strings of 100 or more that stand earlier in the corpus; documents left without text go.

    ``n_chars`` is counted anew where the table has it. Documents without an id stay whole.
    """
    hand_over_in_parts(spark)
    cut = suffixes.remove_repeats(docs.withColumns({f"__{c}": F.col(c) for c in RESULTS if c in docs.columns}), as_text=True)
    left = cut.where((F.col("n_removed") == 0) | (F.trim("kept") != ""))
    columns = {c: F.col(f"__{c}" if c in RESULTS else f"`{c}`") for c in docs.columns}
    columns["text"] = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
    return left.select(*[column.alias(name) for name, column in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048, mixed by source; a null text is packed as an empty one."""
    hand_over_in_parts(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate groups", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
