"""Filter raw documents by language and quality, then deduplicate, decontaminate and tokenize them.

Each stage takes the Spark session, the output of the previous stage and the corpus directory. The
four filter stages preserve the input schema and do not modify rows. Null and empty texts are
dropped in the first stage, and duplicate rows in the third. Texts are never truncated, and every
stage accepts an empty table.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.llm import bpe
from faultboard.llm.decontamination import drop_contaminated
from faultboard.llm.language import filter_known_languages, fit_prototypes
from faultboard.llm.quality_rules import filter_by_quality
from faultboard.llm.queries import read_corpus_table
from faultboard.llm.simhash import drop_near_duplicates
from faultboard.session import build_session
from faultboard.sinks.scratch import create_scratch_folder, scratch_scope


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language occurs among the labelled documents."""
    return filter_known_languages(docs, fit_prototypes(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the weighted quality rules classify as prose."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, the token count and the decoded text."""
    encoded_df = bpe.encode(docs).drop("text")
    return bpe.decode(
        encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))
    )


STAGES = [
    ("language_id", filter_language),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
