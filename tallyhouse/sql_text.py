"""Reference SQL queries for the jobs, in DuckDB's dialect.

They live in a ``sql`` folder beside each job and are written for clarity, not speed. Tests, or an
auditor with an extract, run them over views named after the input tables to check a job's result
independently of Spark.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, expanding each ``{other}`` placeholder into the query of that name."""
    matches = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise LookupError(f"expected one {name}.sql, found {len(matches)}")
    return expand_subqueries(matches[0].read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each ``{name}`` placeholder in ``statement`` with the named query as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )
