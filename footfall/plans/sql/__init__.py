"""Reference DuckDB queries that define each plan's expected output over the tables in a data folder.

The queries favour clarity over speed, and the tests compare plan results against them.
A `{{name}}` placeholder expands to the subquery in `parts/name.sql`.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load `<name>.sql` and recursively expand its subquery placeholders."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(f'parts/{match[1]}')})", template
    )
