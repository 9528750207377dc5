"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from faultboard.session import build_session
from tests.awkward import EdgeCasePlant
from tests.plant import write_tables

# Use an unusual time zone to catch results that depend on it, and fail on accidental cross joins.
STRICT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.crossJoin.enabled": "false",
}

# On a few thousand rows, the overhead of codegen, large buffers and checksum files dominates.
FAST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.checksum.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:MetaspaceSize=256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("JAVA_TOOL_OPTIONS", FAST_JVM_OPTIONS, prepend=" ")
        session = build_session(
            "local[4]", {**STRICT_SPARK_CONF, **FAST_SPARK_CONF, **warehouse_conf}
        )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_path(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to two weeks of sample data for a small plant."""
    return get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a dataset large enough to evaluate models and estimates."""
    return get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return EdgeCasePlant(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: Mapping) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture
def as_if_large(
    configure: Callable[[Mapping], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force joins and ordered scans onto the code paths used for large, skewed tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("faultboard.operators.ordered.MIN_CROWDED_ROWS", 0)
    monkeypatch.setattr("faultboard.operators.ordered.BLOCKS_PER_TASK", 40)


@pytest.fixture(params=["sample", "awkward"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample data and the edge-case data, the latter with ``as_if_large``."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write during the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def output(tmp_path: Path) -> Path:
    """Path to a job output folder that does not exist yet."""
    return tmp_path / "output"
