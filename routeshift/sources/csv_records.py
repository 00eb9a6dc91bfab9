"""Parallel record splitting for CSV files with multiline quoted fields.

A quote starts a quoted field only at the beginning of the field, and is literal elsewhere, as in ``6" PIPE``. Within a
quoted field, quotes are escaped by doubling. A multiline field must be closed directly before a comma or line ending.
"""

import csv
import io
import logging

from pyspark.sql import DataFrame, SparkSession

from routeshift.functions.literals import literal
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.sources.split_scan import (
    StateTransition,
    SplitScan,
    concat_text_expr,
    read_fragments,
    with_forward_fill,
)
from routeshift.workspace import stage

_log = logging.getLogger(__name__)

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
# Matches a line that starts outside quotes and ends inside them.
_UNCLOSED_QUOTE_PATTERN = literal(
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"[^,]*+|[^",][^,]*+)?+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
# Matches a line that starts inside quotes and closes them in the middle of a field.
_INVALID_CLOSING_QUOTE_PATTERN = literal(rf'\A{_QUOTED_CONTENT_PATTERN}"[^,\r\n]')
_QUOTED_FIELD_PATTERN = literal(rf'(?<![^,])"{_QUOTED_CONTENT_PATTERN}"')
_LINE_PATTERN = literal(r"[^\r\n]*+(?:\r\n|\r|\n)")
_LINE_END_PATTERN = literal(r"(?:\r\n|\r|\n)\z")
_NOT_BLANK_FILTER = "text RLIKE " + literal(r"[^\x00-\x20]")


class CsvQuotingError(ValueError):
    """A file has unbalanced quotes, so its record boundaries cannot be determined."""


def has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field. If none does, each line is a complete record."""
    unclosed_df = spark.read.text(path).filter(
        f"""contains(value, '"') AND value RLIKE {_UNCLOSED_QUOTE_PATTERN}"""
    )
    return unclosed_df.count() > 0


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the column names and the ``text`` of each non-blank data record, preserving embedded line breaks.

    Only blocks that contain a multiline field are shuffled. If each line of a multiline record looks like a complete
    record, two stray quotes may be the cause. The record is still parsed as quoted, and a warning gives its location.

    Raises:
        CsvQuotingError: If a quote is not properly closed. The message includes the file and line number.
    """
    # A bare carriage return also ends a line, but is rare enough to be split within the task that reads it.
    lines_expr = rf"if(contains(text, '\r'), regexp_extract_all(text || '\n', {_LINE_PATTERN}, 0), array(text || '\n'))"
    lines_df = read_fragments(spark, path, "\n").selectExpr(
        "file", "split", f"explode({lines_expr}) AS text"
    )
    scan = SplitScan.of(
        lines_df,
        from_outside=StateTransition(
            f"""contains(text, '"') AND text RLIKE {_UNCLOSED_QUOTE_PATTERN}"""
        ),
        from_inside=StateTransition(
            f"""NOT contains(text, '"') OR ('"' || text) RLIKE {_UNCLOSED_QUOTE_PATTERN}"""
        ),
    )
    fast_path_filter = "quiet AND NOT quoted AND number > 1"
    resolved_df = scan.settled(f"NOT ({fast_path_filter})")
    is_multiline = "quoted OR after.quoted"
    single_line_df = resolved_df.filter(f"NOT ({is_multiline})").select(
        "file", "number", "text"
    )
    records_df = single_line_df.union(
        _assemble_multiline_records(resolved_df.filter(is_multiline))
    ).filter(_NOT_BLANK_FILTER)

    first_records_df = summarize(
        records_df, ["file"], number="min(number)", text="min_by(text, number)"
    )
    headers_df = stage(first_records_df, "headers")
    data_df = lookup_join(records_df, headers_df, ["file", "number"], "anti").select(
        "file", "text"
    )
    text_df = data_df.union(scan.pieces_in(fast_path_filter).filter(_NOT_BLANK_FILTER))
    return _parse_column_names(headers_df, path), text_df.selectExpr(
        f"regexp_replace(text, {_LINE_END_PATTERN}, '') AS text"
    )


def _parse_column_names(headers_df: DataFrame, path: str) -> list[str]:
    distinct_headers = (
        headers_df.selectExpr(f"regexp_replace(text, {_LINE_END_PATTERN}, '')")
        .distinct()
        .take(2)
    )
    if len(distinct_headers) > 1:
        raise ValueError(f"The files of {path} have different headers")
    return (
        next(csv.reader(io.StringIO(distinct_headers[0][0], newline="")))
        if distinct_headers
        else []
    )


def _assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines. Validate first, or one stray quote could collect the rest of a file."""
    filled_df = with_forward_fill(lines_df, opened="if(quoted, NULL, number)")
    keyed_df = filled_df.selectExpr("*", "if(quoted, opened, number) AS first")
    comma_count = (
        f"regexp_count(regexp_replace(text, {_QUOTED_FIELD_PATTERN}, ''), ',')"
    )
    checks_df = summarize(
        keyed_df,
        ["file", "first"],
        last="max(number)",
        broken=f"max_by(after.quoted, number) OR bool_or(quoted AND text RLIKE {_INVALID_CLOSING_QUOTE_PATTERN})",
        doubtful=f"min({comma_count}) > 0 AND min({comma_count}) = max({comma_count})",
    )
    issues_df = checks_df.filter("broken OR doubtful").selectExpr(
        "count(*)", "min(struct(NOT broken, file, first, last))"
    )
    count, worst_issue = issues_df.first()
    if count:
        is_parseable, file, first, last = worst_issue
        if not is_parseable:
            raise CsvQuotingError(
                f"The record in line {first} of {file} has a quoted field that is never closed"
            )
        _log.warning(
            "Quotes join lines %d to %d of %s, which look like records (%d such)",
            first,
            last,
            file,
            count,
        )
    return summarize(keyed_df, ["file", "first"], text=concat_text_expr())
