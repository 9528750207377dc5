"""Column expressions that render a report's rows as fixed-width text tables and chat blocks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultboard.functions.clock import to_local
from faultboard.settings import SHIFT_REPORT, ReportSpec

# Report headings, and replacements for values that would break the table layout.
FAULTS_TITLE = "Fail Count by Parameter:"
PARETO_TITLE = "Fails by Station Pareto:"
ORIGINS_TITLE = "Fails by Hairpin Station:"
SHIFT_TITLE = "Shift Summary (Last Shift)"
HEADERS = {
    "fail_count": "COUNT",
    "station_name": "STATION_NAME",
    "parameter_name": "PARAMETER_NAME",
    "origin_no": "ORIGIN_STATION",
}
NULL_PLACEHOLDER = "None"
ESCAPES = {"\t": r"\t", "\r": r"\r", "\n": r"\n"}
FIRST_COLUMN_WIDTH = 6
TIME_FORMAT = "yyyy-MM-dd HH:mm"

FAULT_FIELDS = ("fail_count", "station_name", "parameter_name")
STATION_FIELDS = ("fail_count", "station_name")
ORIGIN_FIELDS = ("fail_count", "station_name", "origin_no")


def _format_cell(value: Column) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(NULL_PLACEHOLDER))
    for character, escape in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def format_text_table(rows: Column, fields: Sequence[str]) -> Column:
    """Format an array of structs as text lines: a header, then right-aligned, untruncated rows.

    An empty or null array produces only the header.
    """
    header = F.array(F.lit([HEADERS[field] for field in fields]))
    body = F.transform(
        rows, lambda row: F.array(*(_format_cell(row[field]) for field in fields))
    )
    cells = F.concat(header, F.coalesce(body, F.array()))
    # Wrap the cells in a single-element array so they are evaluated once despite being used twice.
    return F.transform(F.array(cells), _align_cells)[0]


def _align_cells(cells: Column) -> Column:
    def update_widths(widths: Column, row: Column) -> Column:
        return F.zip_with(
            widths, row, lambda width, cell: F.greatest(width, F.length(cell))
        )

    def format_rows(widths: Column) -> Column:
        def format_row(row: Column) -> Column:
            padded = F.zip_with(
                row, widths, lambda cell, width: F.lpad(cell, width, " ")
            )
            return F.array_join(padded, " ")

        return F.transform(cells, format_row)

    return F.aggregate(cells, F.lit([FIRST_COLUMN_WIDTH]), update_widths, format_rows)


def _build_block(block_type: str, text: Column | None = None) -> Column:
    content = (
        F.lit(None).cast("struct<type:string,text:string>")
        if text is None
        else F.struct(F.lit("mrkdwn").alias("type"), text.alias("text"))
    )
    return F.struct(F.lit(block_type).alias("type"), content.alias("text"))


def _build_table_block(rows: Column, fields: Sequence[str]) -> Column:
    fence = F.lit("```")
    return _build_block(
        "section",
        F.concat(fence, F.array_join(format_text_table(rows, fields), "\n"), fence),
    )


def format_period(start: Column, end: Column, tz: str) -> Column:
    """Format a period in local time, followed by the time zone name."""
    start_text, end_text = (
        F.date_format(to_local(ts, tz), TIME_FORMAT) for ts in (start, end)
    )
    return F.concat(start_text, F.lit(" to "), end_text, F.lit(f" ({tz})"))


def build_report_blocks(
    report: ReportSpec, period: Column, with_origins: bool = False
) -> Column:
    """Build a report's chat blocks: the fault table and station Pareto between two dividers.

    Rows are read from the array columns ``<report>_faults`` and ``<report>_stations``. If
    ``with_origins`` is set, a third table is built from ``<report>_origins``.
    """
    heading_blocks = (
        [_build_block("section", F.lit(f"*{SHIFT_TITLE}*"))]
        if report == SHIFT_REPORT
        else []
    )
    origin_blocks = [
        _build_block("section", F.lit(f"*{ORIGINS_TITLE}*")),
        _build_table_block(F.col(f"{report.name}_origins"), ORIGIN_FIELDS),
    ]
    return F.array(
        _build_block("divider"),
        *heading_blocks,
        _build_block("section", F.concat(F.lit(f"*{FAULTS_TITLE}* "), period)),
        _build_table_block(F.col(f"{report.name}_faults"), FAULT_FIELDS),
        _build_block("section", F.lit(f"*{PARETO_TITLE}*")),
        _build_table_block(F.col(f"{report.name}_stations"), STATION_FIELDS),
        *(origin_blocks if with_origins else []),
        _build_block("divider"),
    )


def build_message_json(blocks: Column) -> Column:
    """Serialize blocks as a JSON chat payload. Nulls are omitted, so dividers have no text key."""
    return F.to_json(F.struct(blocks.alias("blocks")), {"ignoreNullFields": "true"})
