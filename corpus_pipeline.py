"""The corpus pipeline: from raw documents to a training mix.

Toxic documents go, then near duplicates but for one of each group, then
documents that hold benchmark items. Personal data is replaced in what is left,
and the sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, mixing, near_duplicates, personal, toxicity
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Learn from the labels under root, and keep the documents that aren't judged toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_labels(spark, docs, root))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return personal.replace_personal_data(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with copies, the number of times that each is to be read."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    copies = mixing.mix_sources(keyed, id_col="_row").where("copies > 0").select(F.col("doc_id").alias("_row"), "copies").dropDuplicates(["_row"])
    return keyed.join(copies, "_row").drop("_row")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under root; each one's result is written to the shared folder before the next reads it."""
    docs, path = read_table(spark, root, "documents"), shared_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(step := f"{path}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(step)
    return docs
