"""Parsing and normalization of source names, file paths and alarm descriptions."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultboard.settings import REJECTED


def has_line_name(source: Column) -> Column:
    """Check whether an alarm source (SHOP-LINE-STATION or SHOP-LINE-DEVICE-STATION) has a line."""
    return source.contains("-")


def extract_line(source: Column) -> Column:
    """Return the second segment of an alarm source in uppercase, or null if there is none."""
    second_segment = F.substring_index(F.substring_index(source, "-", 2), "-", -1)
    return F.when(has_line_name(source), F.upper(second_segment))


def extract_station(source: Column) -> Column:
    """Return the text after the last dash (possibly empty), or the whole source if it has none."""
    return F.substring_index(source, "-", -1)


def build_composite_key(*cols: Column | str) -> Column:
    """Build a dash-separated key. Only the last value may contain dashes; lines and stations never do."""
    return F.concat_ws("-", *cols)


def split_composite_key(key_col: str, *col_names: str) -> list[Column]:
    """Split a key from ``build_composite_key`` back into named columns."""
    segments = F.split(key_col, "-", len(col_names))
    return [segments[index].alias(name) for index, name in enumerate(col_names)]


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case."""
    return F.lower(text).contains(F.lower(F.lit(substring)))


def has_reject_marker(path: Column) -> Column:
    """Check whether a press file path contains the case-sensitive reject marker."""
    return path.contains(REJECTED)


def parse_station_number(name: Column) -> Column:
    """Parse a station name as an integer, so ``' 031 '`` matches ``'31'``; null if invalid."""
    trimmed = F.trim(name)
    return F.when(trimmed.rlike(r"\A[0-9]{1,9}\z"), trimmed.try_cast("int"))


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this, so non-ASCII text uses a pandas UDF."""

    # Defined locally so it is pickled by value and executors do not need this package installed.
    @F.pandas_udf("string")
    def normalise(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFC")

    return F.coalesce(
        normalise(F.when(F.octet_length(text) > F.length(text), text)), text
    )


def extract_template(description: Column) -> Column:
    """Reduce a description to a template by masking numbers and normalizing case and whitespace."""
    masked = F.regexp_replace(F.lower(normalize_nfc(description)), "[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, r"[ \t\r\n\xA0]+", " "))
