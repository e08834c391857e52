"""Reference DuckDB SQL that defines a query's expected output and is not optimized for scale.

The SQL documents the queries and serves as the test oracle. Statements select from the event and
topic tables by name; `${name}` includes another statement as a subquery.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_definition(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load the SQL for a query or shared fragment, with all references expanded."""
    folder = _SQL_FOLDER if has_definition(name) else _SQL_FOLDER / "parts"
    return expand_references((folder / f"{name}.sql").read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each `${name}` with the referenced statement, wrapped in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
