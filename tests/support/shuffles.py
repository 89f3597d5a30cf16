"""Helpers for measuring how much data a DataFrame shuffles."""

import io
import os
import re
from contextlib import redirect_stdout, suppress

_UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


def shuffled_bytes(df) -> float:
    """Collect `df` and return the total uncompressed size of its shuffles in bytes."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)", plan.getvalue()
    )
    assert sizes, plan.getvalue()
    return sum(float(size) * _UNITS[unit] for size, unit in sizes)


def shuffle_files(spark) -> dict[str, int]:
    """Return the on-disk size of each shuffle file in a local session, keyed by filename."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for folder, _, filenames in os.walk(local_dir):
            for filename in filter(
                re.compile(r"shuffle_.*\.data").fullmatch, filenames
            ):
                with suppress(FileNotFoundError):
                    sizes[filename] = os.path.getsize(f"{folder}/{filename}")
    return sizes
