"""Schemas of the plant's source tables. Timestamps are UTC and all columns are nullable."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
NUMBER = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class SourceTable:
    """A source table's name and declared schema."""

    name: str
    schema: StructType


def _build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ALARM_FIELDS = {
    "alarm_source_scada_short_name": TEXT,
    "alarm_description": TEXT,
    "alarm_priority_desc": TEXT,
    "activated_at": TIME,
    "cleared_at": TIME,
}

ALARMS = SourceTable(
    "scada_alarms", _build_struct(alarm_id=ID, **_ALARM_FIELDS, ingested_at=TIME)
)
ALARM_CHANGES = SourceTable(
    "alarm_changes",
    _build_struct(
        change_id=ID, alarm_id=ID, op=TEXT, **_ALARM_FIELDS, ingested_at=TIME
    ),
)
ALARM_FEED = SourceTable(
    "alarm_feed", _build_struct(message_id=ID, payload=TEXT, ingested_at=TIME)
)
PRESS_FILES = SourceTable(
    "press_files",
    _build_struct(
        file_id=ID,
        file_name=TEXT,
        relative_path=TEXT,
        shop_name=TEXT,
        line_name=TEXT,
        station_name=TEXT,
        serial_no=TEXT,
        last_modified_at=TIME,
        ingested_at=TIME,
    ),
)
PRESS_CURVES = SourceTable(
    "press_curves",
    _build_struct(file_id=ID, step_mm=NUMBER, force_kn=ArrayType(NUMBER)),
)
RESULTS = SourceTable(
    "station_results",
    _build_struct(
        result_id=ID,
        shop_name=TEXT,
        line_name=TEXT,
        station_name=TEXT,
        serial_no=TEXT,
        parameter_name=TEXT,
        measured_value=NUMBER,
        lower_limit=NUMBER,
        upper_limit=NUMBER,
        verdict=TEXT,
        alarm_description=TEXT,
        recorded_at=TIME,
        ingested_at=TIME,
    ),
)
LINKS = SourceTable(
    "component_links",
    _build_struct(
        link_id=ID, parent_serial=TEXT, child_serial=TEXT, origin_station=TEXT
    ),
)
STATIONS = SourceTable(
    "stations", _build_struct(station_name=TEXT, next_station=TEXT, process_name=TEXT)
)
RUNS = SourceTable(
    "report_runs", _build_struct(run_id=ID, as_of=TIME, launched_by=TEXT)
)
CONFIGS = SourceTable(
    "report_configs",
    _build_struct(
        config_id=ID,
        source_pattern=TEXT,
        priorities=ArrayType(TEXT),
        zone_name=TEXT,
        gate_hours=ArrayType(INTEGER),
        row_limits=_build_struct(hourly=INTEGER, shift=INTEGER),
    ),
)

ALL_TABLES = (
    ALARMS,
    ALARM_CHANGES,
    ALARM_FEED,
    PRESS_FILES,
    PRESS_CURVES,
    RESULTS,
    LINKS,
    STATIONS,
    RUNS,
    CONFIGS,
)
