"""Reference SQL statements for validating job results on another engine.

Each ``.sql`` file is stored next to its job. It targets DuckDB, reads the input tables as views, and uses the simplest
query for the result instead of mirroring the job's implementation. A ``$name`` placeholder refers to ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL file with all placeholders expanded."""
    return expand_statements(statement_files()[name].read_text(encoding="utf-8"))


def expand_statements(sql: str) -> str:
    """Replace each ``$name`` in ``sql`` with the named statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
