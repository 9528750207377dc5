"""Tests that extra input columns do not affect any operator. All rows are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from faultboard.llm.queries import QUERIES
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import SCHEMAS, generate_text, write_corpus

# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_salt _spare block content count decoded digest error fingerprint first held_out host key "
    "kept label last leaks length n_bytes N_Tokens node original part path payload position rule "
    "score serial shift size terms token_ids turns verdict a.b `c"
).split()


@pytest.fixture(scope="module")
def corpora(tmp_path_factory) -> tuple[str, str]:
    """Write a baseline corpus and a copy with a non-comparable map column per conflicting name."""
    rng = Random(1)
    texts = [generate_text(rng, 70) for _ in range(4)]
    rows_by_table = {
        "documents": [
            (n, text, "ka") for n, text in enumerate([*texts, texts[1], None])
        ],
        "labels": [(n, 1) for n in range(4)],
        "benchmark": [(1, texts[0])],
        "pages": [(n, "http://example.net/fr/", texts[0] * 3) for n in range(3)],
        "conversations": [
            (n, i, "user", texts[i]) for n in range(3) for i in range(n + 1)
        ],
    }
    baseline_dir, wide_dir = (
        write_corpus(tmp_path_factory.mktemp("corpus"), **rows_by_table)
        for _ in range(2)
    )
    for name in SCHEMAS:
        table = pq.read_table(f"{wide_dir}/{name}.parquet")
        for column in CONFLICTING_COLUMN_NAMES:
            map_values = pa.array(
                [[("old", 1)]] * len(table), pa.map_(pa.string(), pa.int64())
            )
            table = table.append_column(column, map_values)
        pq.write_table(table, f"{wide_dir}/{name}.parquet")
    return baseline_dir, wide_dir


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_conflicting_columns_do_not_change_result(spark, corpora, query):
    baseline_df, wide_df = (query(spark, data_dir) for data_dir in corpora)
    assert (
        collect_sorted_rows(wide_df.select(*baseline_df.columns))
        == collect_sorted_rows(baseline_df)
        != []
    )
