"""Maintain one current record per press file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.names import has_reject_marker
from faultboard.operators.rows import filter_not_null
from faultboard.settings import ACCEPTED, REJECTED
from faultboard.sinks.loads import append_new_rows, quarantine
from faultboard.sinks.scratch import resolve_output_folder
from faultboard.sinks.stored import PartitionSpec, StoredTable
from faultboard.sources.schemas import PRESS_FILES
from faultboard.sources.tables import read_table

ENTRY_COLUMNS = (
    "file_id",
    "file_name",
    "line_name",
    "station_name",
    "serial_no",
    "last_modified_at",
)

# The date folder is part of the key, so a path never changes partition and a load affects few.
BY_PATH_DATE = PartitionSpec(
    "path_date",
    "try_cast(regexp_extract(file_path, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0) AS DATE)",
)


def press_file_ingest(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the raw press listing into ``output/files``, keeping one record per path.

    Compare ``folder_verdict`` with ``counted_as_reject`` to see where the reporting rule, which
    matches the reject marker anywhere in the path, disagrees with the folder the press wrote to.
    """
    return load_listing(
        read_table(spark, tables, PRESS_FILES), resolve_output_folder(spark, output)
    )


def load_listing(listing: DataFrame, folder: str) -> DataFrame:
    """Apply one load and return all current records; loads may overlap or arrive out of order.

    Entries are first appended to a history table, ``folder/entries``, from which the affected date
    partitions are then rebuilt. An interrupted load can therefore be completed by rerunning it.
    """
    spark = listing.sparkSession
    quarantine(
        listing.filter(F.col("relative_path").isNull()),
        f"{folder}/quarantine",
        "file_id",
    )
    normalized_path = F.replace("relative_path", F.lit("\\"), F.lit("/")).alias(
        "file_path"
    )
    entries = filter_not_null(listing, "relative_path").select(
        normalized_path, *ENTRY_COLUMNS
    )

    history_table = StoredTable(
        spark, f"{folder}/entries", entries.schema, BY_PATH_DATE
    )
    affected_partitions = history_table.partitions_of(entries)
    append_new_rows(history_table, entries.distinct(), "file_id")

    records = get_latest_records(history_table.read(affected_partitions))
    files_table = StoredTable(spark, f"{folder}/files", records.schema, BY_PATH_DATE)
    files_table.replace(records, affected_partitions)
    return files_table.read()


def get_latest_records(entries: DataFrame) -> DataFrame:
    """Return the latest record for each ``file_path``, given distinct listing entries."""
    latest_entry = F.max_by(
        F.struct(*ENTRY_COLUMNS), F.struct("last_modified_at", "file_id")
    )
    path_parts = F.split("file_path", "/")
    parent_folder = F.upper(F.try_element_at(path_parts, F.lit(-2)))
    return (
        entries.groupBy("file_path")
        .agg(latest_entry.alias("entry"), F.count("*").alias("listings"))
        .select("file_path", "entry.*", "listings")
        .withColumns(
            {
                "file_name": F.coalesce(
                    "file_name", F.substring_index("file_path", "/", -1)
                ),
                "folder_verdict": F.when(
                    parent_folder.isin(ACCEPTED, REJECTED), parent_folder
                ),
                "counted_as_reject": has_reject_marker(F.col("file_path")),
            }
        )
    )
