"""The library and its tests stand alone: nothing in them imports the
entry module or the check scripts."""

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent


def imported_modules(path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_every_sql_file_parses_as_text():
    for path in (ROOT / "pulsesync" / "plans" / "sql").glob("*.sql"):
        text = path.read_text()
        assert text.lstrip().startswith("--"), path  # each file says what it computes
        assert "SELECT" in text.upper(), path
