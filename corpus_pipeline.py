"""Five-stage pipeline that builds a training mix from raw documents.

    python corpus_pipeline.py TABLES OUTPUT

Each stage takes (spark, docs, folder), where the folder contains `labels` and `benchmark`, and processes the full
output of the previous stage. Results are materialized as Parquet, so losing an executor recomputes only part of one
stage. Every stage processes long texts without truncation, passes through extra columns regardless of their names,
and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.corpus import scan
from blotter.llm.decontamination import drop_contaminated
from blotter.llm.frames import materialize
from blotter.llm.line_dedup import without_repeated_runs
from blotter.llm.mixing import SourceMix
from blotter.llm.simhash import drop_near_duplicates
from blotter.llm.toxicity import drop_toxic, train_on_labels


def filter_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a classifier on `docs` and their confirmed toxic labels, then drop the documents it flags.

    Null and empty texts are scored as having no features, and identical texts get the same score. A score of exactly
    0.5 counts as toxic. Labels with a null id or a null value do not mark any document as toxic.
    """
    return drop_toxic(docs, train_on_labels(docs, scan(spark, folder, "labels")))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated line sequences after their first occurrence, and drop documents left empty as a result.

    Null and blank texts are kept. Null ids sort last. Duplicate rows count as one occurrence and get the same result.
    """
    return without_repeated_runs(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) from each group of near duplicates.

    Null and blank texts form one group. Ties on id are broken by a hash of the text; duplicate rows are kept once.
    Texts are compared after line deduplication, so a near duplicate that has lost the lines it shared with
    its original may no longer match it. In that case its edited lines are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept, and null or empty benchmark items match nothing. Ids are ignored, so duplicate rows
    get the same result.
    """
    return drop_contaminated(docs, scan(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample or downsample each source to its target, and assign each output row a slot in the mix.

    Texts with no words are never sampled. The null source sorts last, and duplicate rows count as separate documents.
    The new columns `epoch`, `slot` and `taken` overwrite any existing columns with those names.
    """
    return SourceMix(docs).documents()


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table in `folder`."""
    docs = scan(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, arguments.tables).orderBy("slot").write.parquet(arguments.output)
