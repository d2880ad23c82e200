"""From a raw corpus to training sequences: filter, deduplicate, decontaminate, pack.

Each stage consumes the previous stage's output. Filter stages preserve all input columns, including extra ones.
All stages treat null text as empty, accept null and duplicate IDs, and return an empty result for empty input.
Very long texts are evaluated in full and split only during packing.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from bounceback.llm.corpus import checkpoint_table
from bounceback.llm.decontamination import drop_contaminated
from bounceback.llm.exact_dedup import drop_exact_duplicates
from bounceback.llm.packing import pack_pieces
from bounceback.llm.queries import read_table
from bounceback.llm.simhash import drop_near_duplicates
from bounceback.llm.tokens import tokenize_pieces
from bounceback.llm.toxicity import drop_toxic, fit_toxicity
from bounceback.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of `docs` and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest ID per text."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its tokens, checksum and sequence position."""
    return pack_pieces(tokenize_pieces(docs)).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = checkpoint_table(stage(spark, df, sf_dir), name)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_path", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_path)
