"""Outbox sinks: folders of JSON reports for a chat relay to post."""

from collections.abc import Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultboard.functions.clock import as_utc
from faultboard.sinks.files import HadoopFolder, generate_unique_name


def post_message(
    message_df: DataFrame, outbox_path: str, subject: str, line: str, as_of: datetime
) -> None:
    """Write the single JSON payload in ``message_df`` to one file, overwriting it on a rerun.

    The payload is collected before anything is written, so a failed job leaves no partial output.
    """
    (payload,) = message_df.first()
    file_name = f"{subject}-{quote(line, safe='')}-{as_utc(as_of):%Y%m%dT%H%M%S}.json"
    HadoopFolder(message_df.sparkSession, outbox_path).write_text(
        file_name, f"{payload}\n", replace=True
    )


def queue_messages(
    messages_df: DataFrame, outbox_path: str, keys: Sequence[str]
) -> None:
    """Append messages not yet in the outbox as JSON Lines, partitioned by the date of ``as_of``.

    Files are written to a staging folder and then moved into place, so the relay never reads a
    partial file and a rerun after an interruption adds only the missing messages. Only the
    partitions for the incoming messages' dates are read.
    """
    spark = messages_df.sparkSession
    folder = HadoopFolder(spark, outbox_path)
    pending_df = messages_df.withColumn("report_date", F.col("as_of").cast("date"))
    if folder.find_last("report_date=*"):
        report_dates = pending_df.select("report_date").distinct().collect()
        existing_partitions = filter(
            folder.has, (f"report_date={day}" for (day,) in report_dates)
        )
        if paths := [folder / name for name in existing_partitions]:
            reader = spark.read.schema(messages_df.select(*keys).schema)
            queued_df = reader.json(paths, recursiveFileLookup=True)
            pending_df = pending_df.join(queued_df, list(keys), "left_anti")

    batch_id = generate_unique_name()
    staging_dir = f"_drafts-{batch_id}"
    writer = pending_df.hint("rebalance", "report_date").write.partitionBy(
        "report_date"
    )
    writer.json(folder / staging_dir, ignoreNullFields=True)
    for name in folder.find(f"{staging_dir}/report_date=*"):
        folder.move(name, f"{name.removeprefix(f'{staging_dir}/')}/batch={batch_id}")
    folder.discard(staging_dir)
