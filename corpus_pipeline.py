"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table.  Each stage
takes what the one before it kept, and its result is written to a table of its own in the
shared folder, so a later stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.llm import byte_bpe, decontamination, jaccard_join, quality_rules, suffix_dedup
from demandkit.llm.tables import read, written

STAGES = [
    ("quality_rules", quality_rules.keep_good),
    ("near_duplicates", jaccard_join.keep_one_of_each),
    ("repeated_strings", suffix_dedup.cut_repeats),
    ("benchmark_leaks", decontamination.drop_leaks),
    ("tokens", byte_bpe.to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
