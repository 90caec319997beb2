"""Reference SQL definitions that serve as the queries' specifications and test oracles.

Each package stores them in its `sql` folder. They use the DuckDB dialect and read from views
named after the tables. A `${name}` placeholder expands to another file's SQL as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    return set(_find_sql_files())


def sql_definition(name: str) -> str:
    """Return the SQL definition of `name` with all subquery placeholders expanded."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
