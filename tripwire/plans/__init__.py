"""Named jobs over a data folder.

Each job is a function ``(spark, base_dir, **params) -> DataFrame`` that
reads the tables it needs from ``base_dir`` (one ``<table>.parquet`` per
table) and returns its result lazily.  Reference SQL for a job, where its
result can be stated in SQL, sits beside it as a ``.sql`` file named for what
it computes; tests run that SQL in DuckDB over the same tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text stored as ``plans/sql/<name>.sql``."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
