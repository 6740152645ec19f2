"""Pipeline that turns a directory of raw documents into packed training sequences.

Each stage writes Parquet that the next stage reads back, so executor loss only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from starkiln.llm import stages
from starkiln.llm.documents import read_table
from starkiln.sources.scratch import scratch_path, scratch_scope

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("line_dedup", stages.strip_boilerplate),
    ("simhash_near_dedup", stages.keep_one_of_each),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents``, ``labels`` and ``benchmark`` in ``sf_dir`` and return the packed sequences.

    Each stage's output is kept in a new directory named after it, under ``output_dir`` or ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or scratch_path(spark, "corpus")
    for name, stage_fn in STAGES:
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
