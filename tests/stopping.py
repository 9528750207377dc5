"""Fault injection helpers that crash jobs after rows are written but before they are committed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from faultboard.sinks.files import HadoopFolder


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(when: Callable[[str], bool]) -> Iterator[None]:
    """Raise ``Stopped`` instead of writing a table version file whose path satisfies ``when``."""
    original_write_text = HadoopFolder.write_text

    def write_or_raise(
        folder: HadoopFolder, name: str, text: str, replace: bool = False
    ) -> None:
        if name.startswith("_versions/") and when(folder / name):
            raise Stopped(name)
        original_write_text(folder, name, text, replace)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFolder, "write_text", write_or_raise)
        yield


def run_with_restarts(job: Callable[[], DataFrame]) -> DataFrame:
    """Crash ``job`` once before each commit to each table, restarting it until it completes."""
    attempted_versions: set[str] = set()

    def is_first_attempt(version_path: str) -> bool:
        is_first = version_path not in attempted_versions
        attempted_versions.add(version_path)
        return is_first

    with stopping(is_first_attempt):
        while len(attempted_versions) < 40:
            try:
                result_df = job()
            except (Stopped, StreamingQueryException) as error:
                assert "Stopped" in f"{error!r} {error}"
            else:
                assert len(attempted_versions) > 1
                return result_df
    raise AssertionError("the job does not get anywhere")
