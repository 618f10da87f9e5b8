"""Predefined legal entity queries. Each reads the trading book in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.entities import master, matching, ownership, registry
from tradeloom.functions.dates import random_update_time
from tradeloom.functions.draws import Draws
from tradeloom.settings import DEFAULTS, Settings
from tradeloom.sources.book import Book


def typed_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid registry records with parsed timestamps and the master's column names."""
    return registry.conform_entities(Book(spark, data_dir).read("raw_entities"))


def dedupe_entities_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry extract by LEI and legal name, keeping the last stored record."""
    return registry.deduplicate_by_key(
        Book(spark, data_dir).read("raw_entities"), "ns1_lei", "ns1_legalname"
    )


def most_recent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated 90% of registry records, ranked by recency."""
    records = (
        Book(spark, data_dir)
        .read("raw_entities")
        .select("line_no", "lastupdatedate", "ns1_lei", "ns1_legalname")
    )
    return registry.get_most_recently_updated(records).select(
        "position", *records.columns
    )


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's registry version history with validity periods."""
    return registry.build_entity_versions(Book(spark, data_dir).read("raw_entities"))


def entity_status_at_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry status of each allocation's fund as of the allocation time."""
    book = Book(spark, data_dir)
    allocations = book.allocations.select(
        "allocation_id", "allocation_lei", "allocation_tradedatetime"
    )
    with_status = registry.attach_registry_status(
        allocations, book.read("raw_entities")
    )
    return with_status.select(
        *allocations.columns, "line_no", "effective_at", "entitystatus"
    )


def registry_master_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level mismatches between the master and the latest registry records."""
    book = Book(spark, data_dir)
    return registry.find_registry_mismatches(book.master, book.read("raw_entities"))


def reconstruct_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build stub master rows for LEIs that appear in blocks but are missing from the master."""
    book = Book(spark, data_dir)
    return master.build_stubs_for_unknown_leis(book.blocks, book.master, settings)


def assign_update_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate a plausible last-update time for each entity, between its entry time and `settings.as_of`."""
    entities = Book(spark, data_dir).master.selectExpr(
        "uid", "bank_entered_datetime AS start_time"
    )
    draws = Draws(settings.seed, "update time", "uid")
    return entities.withColumn(
        "update_time",
        random_update_time(draws, "updated", F.col("start_time"), settings.as_of),
    )


def ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's ultimate parent, or report the cycle or broken link that ends its ownership chain."""
    return ownership.find_ultimate_parents(Book(spark, data_dir).master)


def legal_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find LEIs that trade under multiple names."""
    return matching.find_conflicting_names(Book(spark, data_dir).blocks)


def recover_master_leis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing LEIs in master rows by matching their names against the registry."""
    book = Book(spark, data_dir)
    return matching.recover_leis(book.master, book.read("raw_entities"))


def match_unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match master entities by name to managers whose LEI is not in the master."""
    book = Book(spark, data_dir)
    return matching.find_similar_master_names(book.blocks, book.master)


def duplicate_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster master rows that describe the same company and identify the surviving record."""
    return matching.find_duplicate_clusters(Book(spark, data_dir).master)


def trading_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster managers and funds linked by allocations, to show how far one entity's data issues can propagate."""
    return matching.find_trading_clusters(Book(spark, data_dir).allocations)
