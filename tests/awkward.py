"""Randomly generated plant tables that consist mostly of edge cases. All data is synthetic.

Timestamps fall on or within a microsecond of window boundaries, around both DST transitions of a
year and far outside that year. Names can be null, empty, padded or in the wrong case. The data is
skewed towards one station and contains many duplicate rows.
"""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.plant import alarm, make_component_link, press_file, result, write_tables

DAYS = [datetime(2024, 3, day) for day in (1, 2, 5, 8, 9, 10, 10, 11, 12, 14, 14)] + [
    datetime(2024, 11, 3)
]
OUTLIER_DAYS = [datetime(1969, 12, 31), datetime(1970, 1, 1), datetime(2031, 7, 1)]
HOURS = [0, 2, 3, 10, 11, 12, 19, 20, 20, 21, 23]
SECONDS = [0, 0, 10, 30, 60, 90, 120, 300, 600, 1200, 1800, 3570]
DURATION_SECONDS = [-60, 0, 10, 30, 60, 300, 1800, 3600, 8 * 3600, 86400, 3 * 86400]
DELAY_SECONDS = [-7200, 0, 0, 0, 5, 5, 1800, 3600, 2 * 3600, 3 * 3600, 4 * 86400]
SOURCES = [
    *["DU02-ROTR01-040"] * 12,
    *["DU02-ROTR01-035", "DU02-ROTR01-030", "du02-rotr01-040", "DU02-ROTR01-PLC1-210"]
    * 2,
    *[
        "AX01-GEAR06-040",
        "AX01-GEAR06-050",
        "AX01-GEAR06-040 ",
        "DU02_ROTR01",
        "DU02-ROTR01-",
    ],
    *["DU02-ROTR01", "-", "", None],
]
DESCRIPTIONS = [
    *["Gate open in cycle", "Oven too hot", "Ram lag"] * 8,
    *[
        "Short-Stab",
        "gate open in cycle ",
        "Gate opn in cycle",
        "Oven  too hot",
        "None",
    ],
    *["Rücklauf", "Rücklauf", "\U0001f527 Tool", "Ｆeeder", 'Tab\t"and"\r\nbreak\\'],
    *["Long " + "x" * 500, "", None, None],
]
PRIORITIES = [
    *["critical", "high"] * 6,
    "medium",
    "low",
    "diagnostic",
    "Critical",
    "high ",
    None,
]
LINES = [*["ROTR01"] * 8, "GEAR06", "GEAR06", "rotr01", "", None]
SERIALS = [
    *(f"SN{number}" for number in range(40)),
    *["SN0"] * 10,
    "sn1",
    "CS1",
    "",
    None,
]
SAMPLES = [0.0, 0.5, 1.0, 1.5, 4.0, 4.0, 7.5, -0.5, math.nan, math.inf, -math.inf, None]
STATION_LAYOUT = {"030": "040", "035": "040", "040": "050", "050": "050", "210": None}
CONFIGS = [
    ("ROTR01", None, None, None, None),
    (
        "rotr01-040",
        ["high", "high", None, "Critical"],
        "Asia/Kolkata",
        [1, 1, None],
        (3, None),
    ),
    ("DU02_", ["critical"], "Europe/Berlin", [], (None, 2)),
    ("0", ["low", "medium"], "America/Chicago", [1, 2, 3], (0, 4)),
    ("", ["critical"], "Australia/Lord_Howe", [7], (2, -1)),
    ("%", None, "UTC", None, None),
    ("GEAR", [], None, None, None),
    ("GEAR", None, "Plant/North", None, None),
    ("GEAR", None, "+01:00", None, None),
    (None, None, None, None, None),
]


class EdgeCasePlant:
    """Generates edge-case plant tables from a random seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def write(self, folder: Path) -> str:
        """Write all tables to ``folder``."""
        alarms = self.alarms()
        press_files = [self.press_file() for _ in range(700)]
        return write_tables(
            folder,
            scada_alarms=self.with_copies(alarms),
            alarm_changes=self.with_copies(
                [self.change(n, alarms[:150]) for n in range(400)]
            ),
            press_files=self.with_copies(press_files),
            press_curves=[
                self.curve(row["file_id"])
                for row in [*press_files[:500], {"file_id": -1}]
            ],
            station_results=self.with_copies([self.result() for _ in range(900)]),
            component_links=self.links(),
            stations=[
                {"station_name": name, "next_station": next_station}
                for name, next_station in STATION_LAYOUT.items()
            ],
            report_runs=[
                {"run_id": n, "as_of": self.time(nulls=False)} for n in range(120)
            ],
            report_configs=[
                self.config(n, *settings) for n, settings in enumerate(CONFIGS)
            ],
        )

    def time(self, nulls: bool = True) -> datetime | None:
        if nulls and self.random.random() < 0.03:
            return None
        day = self.pick(OUTLIER_DAYS if self.random.random() < 0.01 else DAYS)
        return day + timedelta(hours=self.pick(HOURS)) + self.about(SECONDS)

    def about(self, seconds: list[int]) -> timedelta:
        return timedelta(
            seconds=self.pick(seconds), microseconds=self.pick([-1, 0, 0, 0, 1])
        )

    def arrival(self, time: datetime | None) -> datetime:
        """Return an arrival time clamped to a range of a few days, regardless of event time."""
        ingested_at = (time or DAYS[0]) + self.about(DELAY_SECONDS)
        return min(max(ingested_at, datetime(2024, 3, 9)), datetime(2024, 3, 14, 23))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = [
            *rows,
            *self.random.choices(rows, k=len(rows) // 10),
            *[rows[0]] * 30,
        ]
        self.random.shuffle(with_duplicates)
        return with_duplicates

    def alarm(
        self, time: datetime | None, description: str | None, **columns: object
    ) -> dict:
        cleared_at = (
            time + self.about(DURATION_SECONDS)
            if time and self.random.random() < 0.8
            else None
        )
        source = self.pick(SOURCES)
        priority = self.pick(PRIORITIES)
        return alarm(
            time,
            description,
            source,
            priority,
            cleared_at,
            self.arrival(time),
            **columns,
        )

    def alarms(self) -> list[dict]:
        independent_alarms = [
            self.alarm(self.time(), self.pick(DESCRIPTIONS)) for _ in range(2000)
        ]
        chained_alarms = [
            self.alarm(start + timedelta(seconds=step), f"Step {step} failed")
            for start in (
                datetime(2024, 3, 14, 19, minute) for minute in range(22, 60, 2)
            )
            for step in range(26)
        ]
        redelivered_alarms = [
            {
                **self.alarm(row["activated_at"], row["alarm_description"]),
                "alarm_id": row["alarm_id"],
                "ingested_at": row["ingested_at"] + timedelta(hours=self.pick([1, 30])),
            }
            for row in independent_alarms[::10]
        ]
        return independent_alarms + chained_alarms + redelivered_alarms

    def change(self, index: int, alarms: list[dict]) -> dict:
        return self.alarm(
            self.time(),
            self.pick(DESCRIPTIONS),
            change_id=index - 50,
            alarm_id=self.pick(
                [self.pick(alarms)["alarm_id"]] * 6 + [index % 20, None]
            ),
            op=self.pick([*["upsert"] * 6, "delete", "delete", "UPSERT", None]),
        )

    def press_file(self) -> dict:
        time = self.time()
        file_name = f"{self.random.randrange(60)}.csv"
        verdict = self.pick(["NOK", "NOK", "NOK", "OK", "OK", "nok", "Ok"])
        paths = [f"L/040/2024-03-1{self.pick('0123')}/{verdict}/{file_name}"] * 6 + [
            f"L\\040\\2024-03-10\\{verdict}\\{file_name}",
            f"L/2024-13-45/OK/{verdict}_{file_name}",
            f"{verdict}/",
            file_name,
            None,
        ]
        return press_file(
            time,
            file_name=self.pick([file_name] * 9 + [None]),
            relative_path=self.pick(paths),
            shop_name=self.pick(["DU02"] * 8 + ["PILOT", None]),
            line_name=self.pick(LINES),
            station_name=self.pick(["040"] * 8 + ["020", "40", None]),
            serial_no=self.pick(SERIALS),
            ingested_at=self.arrival(time),
        )

    def curve(self, file_id: int) -> dict:
        samples = self.random.choices(
            SAMPLES, k=self.pick([0, 1, 2, 3, 12, 20, 20, 20, 300])
        )
        return {
            "file_id": file_id,
            "step_mm": self.pick([0.5] * 6 + [0.0, -0.5, math.nan, math.inf, None]),
            "force_kn": self.pick([samples] * 15 + [None]),
        }

    def result(self) -> dict:
        time = self.time()
        return result(
            time,
            self.pick(SERIALS),
            line_name=self.pick(LINES),
            station_name=self.pick(
                ["210"] * 5 + ["050", "050", "065", "080", "50", None]
            ),
            parameter_name=self.pick(
                ["Depth", "Depth", "Runout", "Oven too hot", None]
            ),
            measured_value=self.pick(SAMPLES),
            lower_limit=self.pick([0.0, -0.0, 0.5, -math.inf, None]),
            upper_limit=self.pick([4.0, 4.0, math.nan, None]),
            verdict=self.pick(["NOK", "NOK", "NOK", "OK", "OK", "nok", None]),
            alarm_description=self.pick([None] * 8 + ["Probe lost", ""]),
            ingested_at=self.arrival(time),
        )

    def links(self) -> list[dict]:
        origins = [
            "031",
            "031",
            "032",
            "31",
            " 031 ",
            "\t31",
            "31\n",
            "-3",
            "1" * 10,
            "",
            None,
        ]
        component_sets = [f"CS{n}" for n in range(25)]
        lots = [f"LT{n}" for n in range(40)]
        return [
            *(
                make_component_link(
                    self.pick(SERIALS), self.pick(component_sets), self.pick(origins)
                )
                for _ in range(70)
            ),
            *(
                make_component_link(self.pick(component_sets), self.pick([*lots, None]))
                for _ in range(30)
            ),
            *(
                make_component_link(self.pick(lots[:30]), self.pick(lots))
                for _ in range(20)
            ),
            *(
                make_component_link(parent, child)
                for parent, child in zip(lots[:14], lots[1:])
            ),
            *(
                make_component_link("LT5", "LT2"),
                make_component_link("LT7", "LT7"),
                make_component_link("SN3", "SN4"),
                make_component_link("SN5", "LT39"),
            ),
            *(
                make_component_link("LT99", "LT99"),
                make_component_link("LT98", "SN6"),
                make_component_link("LT3", "SN7"),
            ),
        ]

    @staticmethod
    def config(
        config_id, source_pattern, priorities, zone, shift_end_hours, row_limits
    ) -> dict:
        return {
            "config_id": config_id,
            "source_pattern": source_pattern,
            "priorities": priorities,
            "zone_name": zone,
            "gate_hours": shift_end_hours,
            "row_limits": row_limits and dict(zip(("hourly", "shift"), row_limits)),
        }
