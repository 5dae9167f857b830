"""Jobs that read a folder of input tables and run an operator chain.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with their declared schemas and returns a lazy DataFrame
(jobs that store tables run their writes and return what they stored).
Parameters that the reports fix (N = 10, the search pattern, a segment value)
are keyword arguments with those defaults.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the job of that name returns, written
    independently (join first, then aggregate) to test the Spark plans."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
