"""Reference implementations of the jobs in plain DuckDB SQL.

Each ``<job>.sql`` favours clarity over speed and queries views named after the input tables. Tests
compare each job's output with its reference query. Shared CTEs are defined in ``_common.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_CTE_PATTERN = re.compile(r"^(\w+) AS \(\n.*?^\)", re.MULTILINE | re.DOTALL)


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on, directly or transitively."""
    common_sql = _SQL_DIR.joinpath("_common.sql").read_text(encoding="utf-8")
    required_ctes = []
    for cte_match in reversed(list(_CTE_PATTERN.finditer(common_sql))):
        if re.search(
            rf"(FROM|JOIN) {cte_match[1]}\b", "\n".join([query, *required_ctes])
        ):
            required_ctes.insert(0, cte_match[0])
    if not required_ctes:
        return query
    cte_sql = ",\n".join(required_ctes)
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement, including the shared CTEs it needs."""
    return prepend_shared_ctes(
        _SQL_DIR.joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
    )


def load_all_statements() -> dict[str, str]:
    """Load all available SQL statements, keyed by job name."""
    file_names = sorted(
        file.name for file in _SQL_DIR.iterdir() if not file.name.startswith("_")
    )
    return {
        job_name: load_statement(job_name)
        for job_name in (name.removesuffix(".sql") for name in file_names)
    }
