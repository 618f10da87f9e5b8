"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
Every stage except the last filters `docs` without modifying its values or schema. Null text is treated as an empty
string, long texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm.decontamination import drop_contaminated
from tradeloom.llm.exact import DigestIndex
from tradeloom.llm.jaccard import JaccardJoin
from tradeloom.llm.queries import pack_documents, read_labels, read_table
from tradeloom.llm.tasks import materialize_large
from tradeloom.llm.toxicity import ToxicityModel
from tradeloom.session import build_session
from tradeloom.sources.scratch import release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in `sf_dir`. Empty texts are kept."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_labels(spark, sf_dir, "toxic")
    )
    return model.drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Also applies to empty texts and duplicate rows."""
    return DigestIndex(spark).deduplicate(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component (five-word shingles, Jaccard >= 0.8).

    Duplicate rows collapse to one, and a text with no words forms its own component.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Empty texts and uncontaminated duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with their ids. An empty text is one token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        stage_input = docs
        docs = materialize_large(stage(spark, docs, sf_dir), name)
        if stage_index:
            release(stage_input)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
