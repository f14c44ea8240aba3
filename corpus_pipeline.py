"""From raw documents to token files for training.

Each stage works on everything that the one before it kept. Results between stages are written
to the shared work folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loomstar.llm.decontamination import remove_contaminated
from loomstar.llm.simhash import keep_one_per_group
from loomstar.llm.source_mixing import mix_documents
from loomstar.llm.token_files import encode_to_files
from loomstar.llm.toxicity import remove_toxic
from loomstar.sources.snapshots import work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    return remove_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't repeat benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files, described document by document."""
    return encode_to_files(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root` and return the last one's result."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}.parquet")
        docs = spark.read.parquet(f"{folder}/{name}.parquet")
    return docs
