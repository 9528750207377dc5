"""Helpers for building small test corpora. All text is synthetic."""

import os
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "i8",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "i8",
    },
    "labels": {"doc_id": "i8", "quality": "i4"},
    "benchmark": {"item_id": "i8", "text": "str"},
    "pages": {"page_id": "i8", "url": "str", "html": "str"},
    "conversations": {"conv_id": "i8", "turn": "i8", "role": "str", "text": "str"},
}

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ma mi mo sa si so".split(),
    "ul": "ul el ur er bu be du de gu ge vu ve lu le ru".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "TWO \n WORDS",
    "12 345 !?",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}wide\x1cseparator\x85next\0zero one",
    "Straße İstanbul ΟΔΟΣ Cafe\N{COMBINING ACUTE ACCENT} É",
    "工厂的机器。停了，又开了 🙂🙂 🙂",
    "it's we'll <|endoftext|>'re <|ENDOFTEXT|> #1 *** a|b",
    "a a a a a a a a",
    "same line\nsame line\n \n \nsame line\r\nother",
]


def generate_text(rng: Random, num_words: int, lang: str = "ka") -> str:
    """Generate random sentences and paragraphs in a synthetic language."""
    text = ""
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        ends_sentence = position % 11 == 0 or position == num_words
        text += word + "." * ends_sentence + ("\n" if position % 44 == 0 else " ")
    return text.rstrip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build the named corpus table as an Arrow table; omitted trailing columns are null."""
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def create_corpus_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build the named corpus table as a DataFrame."""
    return spark.createDataFrame(table(name, rows))


def write_corpus(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer file under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))
