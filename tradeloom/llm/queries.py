"""Predefined queries over a directory with the Parquet tables `documents`, `labels`, `benchmark` and `pages`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.corpus import in_fold
from tradeloom.llm.decontamination import flag_contaminated
from tradeloom.llm.exact import DigestIndex
from tradeloom.llm.jaccard import JaccardJoin
from tradeloom.llm.language_model import score_texts
from tradeloom.llm.packing import pack_along_curve
from tradeloom.llm.quality import QualityModel
from tradeloom.llm.substrings import remove_repeated_passages
from tradeloom.llm.templates import TemplateRemover
from tradeloom.llm.toxicity import ToxicityModel
from tradeloom.llm.urls import classify_urls, rule_table

# Default URL rules as (verdict, host, path) tuples.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read `doc_id` and `label_column`, aliased to `label`, from the `labels` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, *extra_columns: Column
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = QualityModel.fit(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    line_stats = F.expr("size(line_scores) AS n_lines"), F.expr(
        "size(filter(line_scores, p -> p < 0.5)) AS bad_lines"
    )
    return _select_predictions(model.score(docs), held_out, *line_stats)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with their `ids` and `ids_crc32`.

    `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_along_curve(docs, tokenizer_file, END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and report what was removed from each document."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.withColumn("changed", F.col("removed_bytes") > 0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained with a tenth of the corpus held out."""
    return score_texts(read_table(spark, data_dir, "documents"), in_fold(10, 0))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text by removing its site template."""
    extracted_df = TemplateRemover().extract(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_blocks"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = ToxicityModel.fit(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out)


def exact_duplicates(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Map each document to the canonical copy of its text. Pass an `index` directory to deduplicate across runs."""
    return DigestIndex(spark, index).add(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
