"""Yearly CSV files that arrive whole, one per table row, with their own separator, encoding and header names.

A file is parsed inside the task that holds its row, because quoted line breaks and the check that every line fits the
header need the whole file.  Files are spread over the cluster; a bad one is reported and leaves the others alone.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from wellspark.functions.text import header_words
from wellspark.schema import RAW_COLUMNS
from wellspark.sources.csv_files import SEPARATORS

#: (header name, raw column, priority); priority 1 is preferred.
HeaderName = tuple[str, str, int]

FIELDS = RAW_COLUMNS[1:]
LINES_PER_BATCH = 10_000


def columns_of(header: list[str], names: list[HeaderName]) -> dict[str, int]:
    """Place of each raw column that the header names, by the name with the lowest priority."""
    places: dict[str, int] = {}
    for at, title in enumerate(header):
        places.setdefault(header_words(title), at)
    found: dict[str, int] = {}
    for name, field, _ in sorted(names, key=lambda x: (x[2], x[0])):
        if name in places:
            found.setdefault(field, places[name])
    return found


def open_file(content: bytes | None) -> tuple[str | None, list[str], Iterator[list[str]]]:
    """(fault, header, lines) of a file; a file with a fault has no lines."""
    try:
        text = (content or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    csv.field_size_limit(sys.maxsize)

    def lines(separator: str) -> Iterator[list[str]]:
        return filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=separator))

    separator = max(SEPARATORS, key=lambda x: len(next(lines(x), [])))
    rows = lines(separator)
    header = next(rows, [])
    if not header:
        return "the file is empty", [], iter(())
    if any(len(line) > len(header) for line in rows):
        return "a line has more fields than the header", header, iter(())
    rows = lines(separator)
    next(rows)
    return None, header, rows


def parse_files(files: DataFrame, names: list[HeaderName]) -> DataFrame:
    """All lines of ``files`` (file_name, content) under the raw columns, as text.

    Each file also gives one row with ``is_file`` true, whose ``fault`` says why the file can't be read, if so.
    Fields that a file lacks are null, as are empty ones.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name"), batch.column("content"), strict=True):
                fault, header, lines = open_file(content.as_py())
                places = columns_of(header, names)
                yield rows(name.as_py(), 1, {}, True, fault)
                for part in batched(lines, LINES_PER_BATCH):
                    values = {field: [line[at] or None if at < len(line) else None for line in part]
                              for field, at in places.items()}
                    yield rows(name.as_py(), len(part), values, False, None)

    def rows(name: str, n: int, values: dict[str, list], is_file: bool, fault: str | None) -> pa.RecordBatch:
        columns = [[name] * n, *(values.get(field, [None] * n) for field in FIELDS), [fault] * n]
        return pa.RecordBatch.from_arrays([*(pa.array(x, pa.string()) for x in columns), pa.array([is_file] * n)],
                                          [*RAW_COLUMNS, "fault", "is_file"])

    schema = ", ".join(f"{c} string" for c in [*RAW_COLUMNS, "fault"]) + ", is_file boolean"
    return files.select("file_name", "content").mapInArrow(parse, schema)
