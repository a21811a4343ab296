"""The command line: import from text feed folders, then export."""

from __future__ import annotations

import os
import tempfile

import pytest
from shiftbridge.session import run_folder
from shiftbridge.sources import store


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_a_failed_run_leaves_no_folder(spark):
    with pytest.raises(ValueError), run_folder(spark, "failing") as path:
        spark.range(3).write.parquet(f"{path}/rows")
        raise ValueError("made up")
    assert not os.path.exists(path.removeprefix("file:"))
