"""Independent reference implementations of the queries in plain DuckDB SQL, which the tests compare against.

Each statement is a file in the ``sql`` directory next to the code it mirrors, written for clarity over speed.
``${name}`` inlines another file's statement, and ``${name(a, b)}`` also substitutes its ``$1`` and ``$2``.
"""

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)(?:\(([^{}]*)\))?\}")


def render_sql(name: str, *extra_roots: Path) -> str:
    """Return the named statement with all placeholders expanded. Searches the package and ``extra_roots``."""
    files = {
        file.stem: file
        for root in (Path(__file__).parent, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    }

    def expand(match: re.Match) -> str:
        arguments = (match[2] or "").split(",")
        sql = re.sub(
            r"\$(\d)",
            lambda arg_match: arguments[int(arg_match[1]) - 1].strip(),
            files[match[1]].read_text(),
        )
        return f"(\n{_PLACEHOLDER_PATTERN.sub(expand, sql)})"

    return _PLACEHOLDER_PATTERN.sub(expand, files[name].read_text())
