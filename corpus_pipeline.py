"""From raw documents to token ids: filter, deduplicate, clean, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns the documents that
the next one works on; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsift.llm.chunked_bpe import tokenized
from callsift.llm.mixing import mixed
from callsift.llm.ngram_jaccard import one_of_each
from callsift.llm.secrets import without_secrets
from callsift.llm.toxicity import without_toxic
from callsift.session import fresh_output_dir
from callsift.sources.tables import read_table

STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source mix", mixed),
    ("token ids", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each one's result stored before the next reads it."""
    folder = fresh_output_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
