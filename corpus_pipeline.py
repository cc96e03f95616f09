"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

``run`` applies the stages in order. Each one gets the documents that the
stage before kept, written as Parquet and read again, so a lost executor never
costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import session
from reelrank.llm import queries
from reelrank.llm.texts import read

#: Name and function of each stage; a function takes the session, the documents and the folder of the other tables.
STAGES = [
    ("quality classifier", queries.keep_good),
    ("SimHash near-dedup", queries.keep_one_of_each),
    ("benchmark decontamination", queries.keep_uncontaminated),
    ("mixing sources to target weights", queries.mix_sources),
    ("token-ID output", queries.encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns what the last one does, a row for each encoded document."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = session.scratch_table(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
