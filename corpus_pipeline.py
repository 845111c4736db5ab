"""Turns raw documents into packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept and applies its
decisions: toxic documents and near copies go, repeated passages are cut, secrets
are masked, and what is left is tokenized and packed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.jaccard import one_of_each_group
from orderlake.llm.packing import pack_documents
from orderlake.llm.passages import remove_repeated_passages
from orderlake.llm.secrets import find_secrets, mask_secrets
from orderlake.llm.tables import Workspace, keep_columns, read
from orderlake.llm.toxicity import TOXIC, fit_labelled, score_toxicity


def _with_length(documents: DataFrame) -> DataFrame:
    """Brings the stored text length up to date, if there is one."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    classifier = fit_labelled(docs, read(spark, sf_dir, "labels"), Workspace(spark, "toxicity"))
    return keep_columns(docs, lambda texts: score_toxicity(texts, classifier).where(F.col("score") < TOXIC))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_columns(docs, lambda texts: one_of_each_group(texts, Workspace(spark, "near-copies")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return _with_length(keep_columns(docs, lambda texts: remove_repeated_passages(texts, Workspace(spark, "passages"))))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return _with_length(keep_columns(docs, lambda texts: mask_secrets(find_secrets(texts, Workspace(spark, "secrets")))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_found_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each stage's result is stored and read again."""
    work, docs = Workspace(spark, "pipeline"), read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
