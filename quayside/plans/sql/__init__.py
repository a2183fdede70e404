"""What the jobs return, stated a second time as plain DuckDB SQL. The tests compare the two.

Each file is one query over the eight sources, written for clarity rather than speed. A line
``-- uses: a, b`` lets it read the results of the files ``a.sql`` and ``b.sql`` under those names.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def with_definitions(query: str) -> str:
    """A query, preceded by everything that it uses."""
    definitions: dict[str, str] = {}

    def define_for(text: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for name in line.split(", "):
                used = (FOLDER / f"{name}.sql").read_text(encoding="utf-8")
                define_for(used)
                definitions.setdefault(name, used)

    define_for(query)
    if not definitions:
        return query
    clauses = ",\n".join(f"{name} AS (\n{text})" for name, text in definitions.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{query})"


def build_statement(name: str) -> str:
    """The complete statement for the result ``name``."""
    return with_definitions((FOLDER / f"{name}.sql").read_text(encoding="utf-8"))
