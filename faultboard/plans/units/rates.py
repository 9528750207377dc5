"""Fault rates normalized by unit volume, and retest recovery rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.operators.periods import assign_shifts
from faultboard.operators.rows import filter_not_null, union_by_name
from faultboard.settings import ACCEPTED, SHIFT_END_HOURS, PLANT_TIMEZONE
from faultboard.sources.alarms import FAULT
from faultboard.sources.faults import has_failed, read_fault_events
from faultboard.sources.schemas import RESULTS
from faultboard.sources.tables import read_table

RATE_BASE_UNITS = 100


def shift_fault_rates(
    spark: SparkSession,
    tables: str,
    *,
    zone: str = PLANT_TIMEZONE,
    gate_hours: Sequence[int] = SHIFT_END_HOURS
) -> DataFrame:
    """Compute faults per 100 tested units for each line and shift.

    Normalizing by volume keeps low-throughput shifts from looking better. Faults are the alarms
    and press rejects counted in the digest. Units are the distinct serial numbers tested at any
    station; the rate is null for a shift with no tested units.
    """
    tests_df = filter_not_null(
        read_table(spark, tables, RESULTS), "line_name", "serial_no"
    ).select("line_name", "serial_no", F.col("recorded_at").alias("fault_at"))
    faults_df = read_fault_events(spark, tables).drop("serial_no")
    return (
        assign_shifts(union_by_name(faults_df, tests_df), "fault_at", zone, gate_hours)
        .groupBy("line_name", "shift_end")
        .agg(
            F.zeroifnull(F.sum("fail_count")).alias("fail_count"),
            F.count_distinct("serial_no").alias("unit_count"),
        )
        .withColumn(
            "fault_rate",
            F.try_divide(F.col("fail_count") * RATE_BASE_UNITS, "unit_count"),
        )
    )


def retest_recoveries(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the retest recovery rate per failed parameter; a high rate suggests a gauge problem.

    A unit counts as retested if the parameter was measured again after its first failure, and as
    recovered if it was accepted after its last failure.
    """
    recorded_at = F.col("recorded_at")
    failed_at = F.when(has_failed(), recorded_at)
    accepted_at = F.when(F.col("verdict") == ACCEPTED, recorded_at)
    units_df = (
        filter_not_null(
            read_table(spark, tables, RESULTS), *FAULT, "serial_no", "recorded_at"
        )
        .groupBy(*FAULT, "serial_no")
        .agg(
            (F.max(recorded_at) > F.min(failed_at)).alias("retested"),
            (F.max(accepted_at) > F.max(failed_at)).alias("recovered"),
        )
    )
    return (
        filter_not_null(units_df, "retested")
        .groupBy(*FAULT)
        .agg(
            F.count("*").alias("failed_units"),
            F.count_if("retested").alias("retested_units"),
            F.count_if("recovered").alias("recovered_units"),
        )
        .withColumn("recovery_rate", F.try_divide("recovered_units", "retested_units"))
    )
