"""Property: any records written in the exchange format parse back to themselves."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from activity_analytics.sources.csv_files import quote_field
from activity_analytics.sources.csv_text import parse_records

fields = st.text(alphabet=st.sampled_from(list('ab ,"\r\n;é﻿')), max_size=8)
records = st.lists(st.lists(fields, min_size=1, max_size=4), max_size=6)


@given(records, st.sampled_from(["\r\n", "\n"]), st.booleans())
@settings(max_examples=300, deadline=None)
def test_written_records_parse_back(rows, line_end, final_line_end):
    # A single empty field would be written as a blank line, which is a record with no fields.
    rows = [r for r in rows if r != [""]]
    text = line_end.join(",".join(quote_field(f) for f in r) for r in rows)
    if rows and final_line_end:
        text += line_end
    assert parse_records(text) == rows


@given(st.lists(st.sampled_from(["", "x", '"q,"', "a,b"]), max_size=5))
@settings(max_examples=100, deadline=None)
def test_blank_lines_are_empty_records(lines):
    text = "\n".join(lines) + ("\n" if lines else "")
    parsed = parse_records(text)
    assert len(parsed) == len(lines)
    assert [p == [] for p in parsed] == [line == "" for line in lines]
