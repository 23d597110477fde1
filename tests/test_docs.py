"""Check that the documentation covers every query and CLI command."""

from pathlib import Path

from wardflow.catalog import QUERIES
from wardflow.cli.commands import COMMANDS

ROOT = Path(__file__).parents[1]


def test_every_query_is_listed_with_its_description():
    query_docs = (ROOT / "docs/queries.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []


def test_every_command_is_in_the_readme():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in COMMANDS
        if f"`{name}`" not in readme and f"wardflow {name} " not in readme
    ] == []
