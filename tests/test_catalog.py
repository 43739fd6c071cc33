"""Tests that the query catalog, documentation and SQL files stay in sync."""

import re
from pathlib import Path

from docklane.catalog import get_named_queries, sql_files


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(get_named_queries())


def test_every_sql_file_is_a_named_query_or_included_fragment():
    fragments = set(re.findall(r"\{\{(\w+)\}\}", "".join(sql_files().values())))
    assert fragments <= sql_files().keys() <= fragments | get_named_queries().keys()
