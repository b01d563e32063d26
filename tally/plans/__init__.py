"""End-to-end batch jobs. Each job is ``job(spark, data_dir, ...) -> DataFrame``.

``data_dir`` is a folder holding the Parquet tables (``access_log``, ``text_lines``,
``pairs``, ``subjects``, ``documents``, ``pages``). SQL files beside the modules state
what a job returns, for comparison in tests; :func:`sql_text` loads one.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The text of ``tally/plans/<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
