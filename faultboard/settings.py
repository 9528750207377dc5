"""Plant-specific constants and report defaults."""

from dataclasses import dataclass
from datetime import datetime

# Raw values as written by the plant's controllers, presses and test stations.
CRITICAL = "critical"
URGENT_PRIORITIES = ("critical", "high")
ROUTINE_PRIORITIES = ("medium", "low", "diagnostic")
ACCEPTED = "OK"
REJECTED = "NOK"
INSERT_PRESS_STATION = "040"
TEST_STATIONS = ("050", "060", "065", "080", "100", "110", "210")
TRACED_STATIONS = ("040", "050", "065")
END_TEST_STATION = "210"
STATION_ROUTE = ("020", "040", "050", "060", "065", "080", "100", "110", "150", "210")
UNIT_PREFIX = "SN"
LOT_PREFIX = "LT"

# Fault name used to report insert press rejects.
PRESS_FAULT_NAME = "Short-Stab"

# Default report scope and schedule. Shift end hours are in the plant's local time.
DEFAULT_SHOP = "DU02"
DEFAULT_LINE = "ROTR01"
PLANT_TIMEZONE = "America/Chicago"
SHIFT_END_HOURS = (5, 15)
SHIFT_HOURS = 8
RUN_MINUTE = 30

# An alarm flood is more than ten alarms in ten minutes, which exceeds what an operator can handle.
FLOOD_WINDOW_MINUTES = 10
FLOOD_THRESHOLD = 10

# Fixed default timestamps (UTC), so that calls that omit them are reproducible.
HISTORY_START = datetime(2024, 3, 1)
DRIFT_CUTOFF = datetime(2024, 3, 8)
TRAINING_CUTOFF = datetime(2024, 3, 11)
FORECAST_CUTOFF = datetime(2024, 3, 12)
AS_OF = datetime(2024, 3, 14, 20, 30)


@dataclass(frozen=True)
class ReportSpec:
    """A report's lookback window, maximum number of faults listed and minimum count shown."""

    name: str
    lookback_hours: int
    limit: int
    min_count: int


HOURLY_REPORT = ReportSpec("hourly", lookback_hours=1, limit=20, min_count=0)
SHIFT_REPORT = ReportSpec("shift", lookback_hours=SHIFT_HOURS, limit=10, min_count=1)
