"""Feeds read from raw files: archives, exported tabs and the form's JSON."""

from __future__ import annotations

import json

import pytest
from kissa.sources.form_pages import read_items


def write(path, text: str, encoding: str = "utf-8") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_items_keep_the_forms_order(spark, tmp_path):
    items = [{"title": "Welcome", "textItem": {}}, {"title": "Name", "questionItem": {"question": {"questionId": "q1"}}},
             {"title": "101 Alpha", "pageBreakItem": {}}, {"questionItem": {"question": {"questionId": "q0"}}}]
    path = write(tmp_path / "items.json", json.dumps({"items": items, "formId": "f"}, indent=1))
    assert [tuple(r) for r in read_items(spark, path).orderBy("position").collect()] == [
        (0, "Welcome", "text", None), (1, "Name", "question", "q1"), (2, "101 Alpha", "page_break", None), (3, None, "question", "q0")]
