"""JSON-lines event files waiting to be published to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions import strip_unicode_space
from loanlake.operators.events import flatten_documents, parse_texts


def publishable_lines(files: DataFrame) -> DataFrame:
    """Lines to send: stripped of white space at both ends, blank ones skipped.

    Lines are not validated or de-duplicated; a cut or malformed line is sent as is.
    Rows are ordered by file name then line number, the order they are sent in.
    """
    stripped = files.select("file_name", "line_no", strip_unicode_space("line").alias("value_text"))
    return (stripped.filter(F.length("value_text") > 0)
            .orderBy(F.col("file_name").asc(), F.col("line_no").asc()))


def flat_events_from_lines(lines: DataFrame) -> DataFrame:
    """The flat event rows the published lines will add, keyed by file and line."""
    parsed = parse_texts(lines, F.col("value_text"), ["file_name", "line_no"])
    return flatten_documents(parsed, ["file_name", "line_no"])
