"""RFC 4180 CSV readers and writers that round-trip string values losslessly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    from_csv,
    isnull,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    struct,
    typeof,
    when,
)

from orderloom.functions.dates import parse_iso_date
from orderloom.sources.files import Location
from orderloom.sources.parquet import ROWS_PER_FILE
from orderloom.sources.tables import Table

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads fields equal to nullValue as null. Use a sentinel, since the default also matches "".
_NULL_MARKER = "\0absent\0"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_NEVER_QUOTED = ("int", "bigint", "date")

# Matches one record: everything up to the next line separator outside quotes.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'


def write_csv(df: DataFrame, folder: Location) -> None:
    """Write CSV part files, each with a header. An empty DataFrame writes one header-only file.

    Sort order is preserved when the part files are read in name order.
    """
    writer = df.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(folder.path, header=True, lineSep="\n")


def read_csv(
    source: Location, table: Table, line_sep: str = "\n", splittable: bool = False
) -> DataFrame:
    """Read a CSV file or folder with the table's schema, failing on a malformed row or header.

    Unquoted empty fields are read as null and quoted ones as empty strings. The line separator is
    explicit because auto-detection rewrites line breaks inside quoted fields.

    Each file is read by a single task unless ``splittable`` is set, which requires that no quoted
    field contains a line break.
    """
    reader = _build_reader(source, table.ddl, line_sep, splittable)
    return reader.csv(source.path, header=True, enforceSchema=False, mode="FAILFAST")


def read_delivered_csv(
    source: Location, table: Table, splittable: bool = False
) -> DataFrame:
    """Read a table from an external system's CSV, validating the header before reading any rows.

    The line separator (LF or CRLF) is detected from the first file; Spark validates the remaining
    files' headers as it reads them. Values that cannot be cast become null, so the validation rules
    reject those rows without failing the job. A row with the wrong field count does fail the job;
    use ``read_csv_files_permissive`` to accept or reject each file independently.
    """
    first_line = source.spark.read.text(source.path, lineSep="\n").first()
    header = first_line.value if first_line else ""
    names = header.removeprefix(_BYTE_ORDER_MARK).removesuffix("\r").split(",")
    table.require_columns([name.strip('"') for name in names])
    line_sep = "\r\n" if header.endswith("\r") else "\n"
    return read_csv(
        source, _with_string_types(table), line_sep, splittable
    ).withColumns(_cast_columns(table))


def read_csv_files_permissive(
    folder: Location, table: Table, splittable: bool = False
) -> DataFrame:
    """Read all lines of all CSV files in a folder without failing on malformed rows or files.

    Rows with the wrong field count are all nulls, and blank lines are skipped. In addition to the
    table's columns, the result has ``file_name``, ``place`` (the sort key within a file) and
    ``is_header`` (true if the row matches the declared column names). Supports LF and CRLF.
    """
    first_col = table.columns[0]
    last_col = table.columns[-1]
    reader = _build_reader(
        folder, f"{_with_string_types(table).ddl}, _malformed string", "\n", splittable
    )
    raw_df = reader.csv(
        folder.path, mode="PERMISSIVE", columnNameOfCorruptRecord="_malformed"
    )
    # Each split is read by a single task, so the ID increases in row order within a split.
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    lines_df = raw_df.select("_metadata.file_name", position.alias("place"), "*")
    lines_df = lines_df.filter("_malformed IS DISTINCT FROM ''")
    lines_df = lines_df.withColumn(first_col, ltrim(first_col, lit(_BYTE_ORDER_MARK)))
    lines_df = lines_df.withColumn(last_col, rtrim(last_col, lit("\r")))
    is_well_formed = isnull("_malformed")
    return lines_df.select(
        "file_name",
        "place",
        (is_well_formed & array(*table.columns).eqNullSafe(lit(table.columns))).alias(
            "is_header"
        ),
        *[
            when(is_well_formed, value).alias(column)
            for column, value in _cast_columns(table).items()
        ],
    )


def to_csv_line(columns: Sequence[str]) -> Column:
    """Format a row as a newline-terminated CSV line, with minimal quoting and nulls left empty."""
    fields = []
    for column in columns:
        text = coalesce(col(column).cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        needs_quotes = ~typeof(column).isin(*_NEVER_QUOTED) & _contains_any(
            text, ',"\r\n'
        )
        fields.append(when(needs_quotes, quoted).otherwise(text))
    return concat(concat_ws(",", *fields), lit("\n"))


def explode_csv_records(
    df: DataFrame, content: Column | str, table: Table
) -> DataFrame:
    """Explode the CSV text in ``content`` into one row per record, parsed as struct ``registro``.

    The text must start with a header. Quoted fields may contain line breaks.
    """
    quote_aware_split = regexp_extract_all(content, lit(_RECORD_PATTERN), 0)
    newline_split = array_remove(split(content, "\n"), "")
    raw_records = when(_contains_any(content, '"\r'), quote_aware_split).otherwise(
        newline_split
    )
    lines_df = df.select("*", posexplode(raw_records).alias("_number", "_line"))
    record = from_csv("_line", table.ddl, {**_DIALECT, "mode": "FAILFAST"})
    records_df = lines_df.filter("_number > 0").withColumn("registro", record)
    return records_df.drop("_number", "_line")


def _contains_any(text: Column | str, characters: str) -> Column:
    return reduce(or_, [contains(text, lit(character)) for character in characters])


def _build_reader(
    source: Location, schema: str, line_sep: str, splittable: bool
) -> DataFrameReader:
    reader = source.spark.read.schema(schema).options(
        **_DIALECT, nullValue=_NULL_MARKER
    )
    return reader.options(multiLine=not splittable, lineSep=line_sep)


def _with_string_types(table: Table) -> Table:
    return Table(table.name, dict.fromkeys(table.columns, "string"))


def _cast_columns(table: Table) -> dict[str, Column]:
    return {
        c: parse_iso_date(c) if t == "date" else col(c).try_cast(t)
        for c, t in table.types.items()
    }
