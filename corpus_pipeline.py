"""From raw documents to training sequences: two filters, two kinds of deduplication, and packing.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve the input columns. See each operator's module in ``tillstock.llm`` for how it
handles nulls, empty texts and duplicate rows.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstock.llm.line_dedup import drop_repeated_lines
from tillstock.llm.near_duplicates import drop_near_duplicates
from tillstock.llm.packing import build_piece_manifest
from tillstock.llm.quality import drop_low_quality
from tillstock.llm.queries import train_toxicity_tagger, build_training_sequences
from tillstock.llm.toxicity import drop_toxic
from tillstock.session import session_builder
from tillstock.sources.scratch import stage
from tillstock.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty texts."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_tagger(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in its first document and update ``n_chars``. Drops no rows."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (five-word shingle Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences; return one row per piece with its position and ``tokens``."""
    return build_piece_manifest(build_training_sequences(docs), with_tokens=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materialising each stage's output."""
    docs = Warehouse(spark, sf_dir).table("documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
