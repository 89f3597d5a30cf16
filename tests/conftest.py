from tests.support.fixtures import (
    data_dir,
    empty_dir,
    messy_dir,
    result_of,
    sample_dir,
    settings,
    spark,
)

__all__ = [
    "data_dir",
    "empty_dir",
    "messy_dir",
    "result_of",
    "sample_dir",
    "settings",
    "spark",
]
