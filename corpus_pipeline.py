"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py data/ out/``.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read
back, so losing an executor only reruns tasks of the current stage. The quality models are trained
on the labelled documents in the data directory, before any filtering.

Every stage processes full texts of any length and returns empty output for empty input. The four
filters return retained rows unchanged, with all columns, regardless of column names or nulls.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm import jobs
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.jaccard_join import JaccardJoin
from halfstar.llm.ngram_model import NgramModel
from halfstar.llm.quality_classifier import QualityClassifier
from halfstar.llm.quality_rules import QualityRules
from halfstar.operators.staging import staging_scope
from halfstar.session import build_session
from halfstar.sources.results import Results


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the attention classifier scores below the threshold.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text
    is scored as an empty string.
    """
    model = QualityClassifier.fit(jobs.load_training_sample(spark, sf_dir))
    return docs.where(model.assess("text")["score"] >= jobs.MIN_QUALITY_SCORE)


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or rejected by the n-gram model.

    Null and empty texts count as too short. Only the text is checked, and a value equal to a
    threshold passes.
    """
    rules = QualityRules(NgramModel.fit(jobs.load_training_sample(spark, sf_dir)))
    return docs.where(rules.judge("text")["kept"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Rows that share an id are kept or dropped together. Rows with a null id or no words are never
    treated as duplicates.
    """
    return JaccardJoin().keep_first(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked on its own text, even if its id is null or duplicated. Null text is kept.
    """
    return find_contamination(
        docs, jobs.read_input(spark, sf_dir, "benchmark")
    ).remove_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into chunks of token ids, each with its sequence and offset.

    Every row is packed, even if its id is null or duplicated. Null or empty text yields only the
    end-of-text token.
    """
    return jobs.tokenize_and_pack(docs)


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, publishing each result as ``corpus/<stage>``.

    The last stage's chunks are returned and also assembled into ``corpus/sequences`` for training.
    """
    store = Results(spark, out_dir)
    docs = jobs.read_input(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        with staging_scope():
            docs = store.write(f"corpus/{stage_name}", stage_fn(spark, docs, sf_dir))
    jobs.publish_sequences(store, f"corpus/{jobs.SEQUENCES_NAME}", docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="the folder in which each stage's result is published"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.out_dir).drop("ids").show()
