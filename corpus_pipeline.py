"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. `docs` has the columns of `documents`, and so has what every
stage but the last returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silbato.llm.columns import stored, table
from silbato.llm.decontamination import contaminated, mark_contamination
from silbato.llm.near_duplicates import drop_near_duplicates
from silbato.llm.packing import pack_documents
from silbato.llm.pu_quality import fit_quality_model, quality_score
from silbato.llm.quality_rules import apply_quality_rules
from silbato.llm.tokens import byte_bpe_model


def classify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    model = fit_quality_model(docs, table(spark, tables_dir, "labels"))
    return docs.where(quality_score("text", model) >= 0.5)


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs, table(spark, tables_dir, "labels")).where("rules.kept").select("d.*")


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth, unchanged."""
    return mark_contamination(docs, table(spark, tables_dir, "benchmark")).where(~contaminated()).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of the documents' pieces in training sequences."""
    return pack_documents(docs, byte_bpe_model())


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`; returns the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
