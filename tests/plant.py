"""Helpers for building small plant tables in tests. All data is synthetic."""

from collections.abc import Iterable
from datetime import datetime
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from faultboard.sources.schemas import ALL_TABLES, SourceTable

_ids = count(1_000_000)


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2024-03-14, the default report date."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-14 {text}")


def _to_datetime(value: str | datetime | None) -> datetime | None:
    return at(value) if isinstance(value, str) else value


def alarm(
    time: str | datetime | None,
    description: str | None = "Gate open",
    source: str | None = "DU02-ROTR01-050",
    priority: str | None = "high",
    cleared: str | datetime | None = None,
    arrived: str | datetime | None = None,
    **columns: object,
) -> dict:
    """Build a ``scada_alarms`` row, or an ``alarm_changes`` row given ``change_id`` and ``op``."""
    return {
        "alarm_id": next(_ids),
        "alarm_source_scada_short_name": source,
        "alarm_description": description,
        "alarm_priority_desc": priority,
        "activated_at": _to_datetime(time),
        "cleared_at": _to_datetime(cleared),
        "ingested_at": _to_datetime(arrived or time or "12:00"),
        **columns,
    }


def press_file(
    time: str | datetime | None, verdict: str = "NOK", **columns: object
) -> dict:
    """Build a ``press_files`` row."""
    file_id = next(_ids)
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "relative_path": f"ROTR01/040/2024-03-14/{verdict}/{file_id}.csv",
        "shop_name": "DU02",
        "line_name": "ROTR01",
        "station_name": "040",
        "serial_no": f"SN{file_id}",
        "last_modified_at": _to_datetime(time),
        "ingested_at": _to_datetime(time or "12:00"),
        **columns,
    }


def result(time: str | datetime | None, serial: str | None, **columns: object) -> dict:
    """Build a ``station_results`` row, defaulting to a failed end-of-line test."""
    return {
        "result_id": next(_ids),
        "shop_name": "DU02",
        "line_name": "ROTR01",
        "station_name": "210",
        "serial_no": serial,
        "parameter_name": "Vibration",
        "verdict": "NOK",
        "recorded_at": _to_datetime(time),
        "ingested_at": _to_datetime(time or "12:00"),
        **columns,
    }


def make_component_link(
    parent: str | None, child: str | None, origin: str | None = None
) -> dict:
    """Build a ``component_links`` row."""
    return {
        "link_id": next(_ids),
        "parent_serial": parent,
        "child_serial": child,
        "origin_station": origin,
    }


def write_tables(base_dir: Path, **table_rows: Iterable[dict]) -> str:
    """Write all plant tables to ``base_dir``. Tables omitted from ``table_rows`` are empty."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        _write_atomically(
            base_dir / f"{table.name}.parquet", table, table_rows.pop(table.name, [])
        )
    assert not table_rows, f"unknown tables: {list(table_rows)}"
    return str(base_dir)


def append_table_files(base_dir: Path, **table_rows: Iterable[dict]) -> str:
    """Append a file to each named table, as the plant does. Other missing tables start empty."""
    for table in ALL_TABLES:
        table_dir = base_dir / f"{table.name}.parquet"
        if table.name in table_rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            _write_atomically(
                table_dir / f"{next(_ids)}.parquet",
                table,
                table_rows.pop(table.name, []),
            )
    assert not table_rows, f"unknown tables: {list(table_rows)}"
    return str(base_dir)


def split_tables_randomly(source_dir: str, target_dir: Path, files: int) -> str:
    """Copy all tables to ``target_dir``, randomly distributing each one's rows across files."""
    for table in ALL_TABLES:
        rows = read_rows(source_dir, table.name)
        Random(files).shuffle(rows)
        (target_dir / f"{table.name}.parquet").mkdir(parents=True)
        for i in range(files):
            _write_atomically(
                target_dir / f"{table.name}.parquet/{i}.parquet", table, rows[i::files]
            )
    return str(target_dir)


def read_rows(base_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows as dictionaries."""
    return pq.read_table(f"{base_dir}/{table_name}.parquet").to_pylist()


def _write_atomically(path: Path, table: SourceTable, rows: Iterable[dict]) -> None:
    """Write a Parquet file atomically so a running stream never reads a partial file."""
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), temp_path
    )
    temp_path.replace(path)
