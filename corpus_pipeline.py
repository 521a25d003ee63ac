"""From raw documents to token ids: a training corpus in five restartable stages.

Each stage works on all rows that the one before it kept.  ``run`` writes every stage's rows as
Parquet to the job's folder in the shared output root and reads them back for the next stage.
A run that was stopped goes on after its last finished stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import contamination, near_duplicates, personal_data, piece_encoding, quality_rules
from basketry.session import StagedRun, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return contamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, piece_ids."""
    encoded = piece_encoding.encode_texts(docs, piece_encoding.model_path())
    return encoded.select("doc_id", F.size("piece_ids").alias("n_tokens"), "piece_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaked),
    ("personal data", redact),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the token ids of what is left.

    Null and empty texts fail the quality rules.  Of repeated rows one stays.  Documents without an
    id, or with the id of another one, are kept like all others.  No documents give no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    job = StagedRun(spark, "corpus_pipeline", [docs, *(read_table(spark, sf_dir, t) for t in ("labels", "benchmark"))])
    for name, stage in STAGES:
        docs = job.stage(name.replace(" ", "_"), partial(stage, spark, docs, sf_dir))
    job.commit()
    return docs
