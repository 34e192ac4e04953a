"""Parse CSV deliveries stored as a table of raw records, where each file has its own header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.csv_text import split_raw_fields, unquote
from cohortlab.operators.combining import join_lookup, union_by_name
from cohortlab.sources.schemas import CSV_HEADERS, REQUIRED_CSV_HEADERS
from cohortlab.workspace import measure

MAX_COLUMNS = 10_000

_LINE_POSITION_COLUMNS = ("line_id", "file_name", "line_no")


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header against the required columns.

    Returns one row per file with an `accepted` flag, the missing and available columns, and the
    header `names`. A missing, empty or malformed header is treated as having no columns.
    """
    is_header = F.col("line_no") == 0
    # Count records separately: aggregating the header text here would make Spark sort all records.
    record_counts_df = lines_df.groupBy("file_name").agg(
        F.count_if(~is_header & (F.col("line_text") != "")).alias("n_records")
    )
    header_without_bom = F.regexp_replace(
        F.min_by("line_text", "line_id"), r"\A\x{FEFF}", ""
    )
    files_df = (
        union_by_name(record_counts_df, lines_df.filter(is_header))
        .groupBy("file_name")
        .agg(F.max("n_records").alias("n_records"), header_without_bom.alias("header"))
    )
    fields = F.transform(split_raw_fields(F.nullif("header", F.lit(""))), unquote)
    header_names = F.col("names")
    missing_columns = F.array_except(F.lit(REQUIRED_CSV_HEADERS), header_names)
    return files_df.withColumn("names", F.coalesce(fields, F.array())).select(
        "file_name",
        (F.size(missing_columns) == 0).alias("accepted"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.array_join(F.sort_array(F.array_distinct(header_names)), ",").alias(
            "available_columns"
        ),
        "n_records",
        "names",
    )


def build_header_report(headers_df: DataFrame) -> DataFrame:
    """Return the `check_headers` result without the `names` column."""
    return headers_df.drop("names")


def build_column_mapping(headers_df: DataFrame) -> dict[str, str]:
    """Map each name in the accepted headers to an output column, adding a suffix on collisions."""
    positions_df = headers_df.filter("accepted").select(
        F.posexplode("names").alias("place", "name")
    )
    ordered_df = (
        positions_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )
    header_names = [
        row.name for row in ordered_df.head(MAX_COLUMNS + 1)
    ] or REQUIRED_CSV_HEADERS
    if len(header_names) > MAX_COLUMNS:
        raise ValueError(f"The files' headers name more than {MAX_COLUMNS} columns")
    column_mapping = {}
    used_names = {
        *CSV_HEADERS.values(),
        *_LINE_POSITION_COLUMNS,
        "defect",
        "line_text",
        "record_id",
    }
    for name in header_names:
        column = name or "unnamed"
        while column.lower() in used_names:
            column += "_"
        column_mapping[name] = CSV_HEADERS.get(name, column)
        used_names.add(column_mapping[name].lower())
    return column_mapping


def parse_records(
    lines_df: DataFrame,
    headers_df: DataFrame,
    column_mapping: Mapping[str, str] = CSV_HEADERS,
) -> DataFrame:
    """Parse the non-empty records of accepted files into the columns in `column_mapping`.

    Empty and missing fields become null; other values are unchanged. Malformed records get a
    `defect` reason and keep their raw `line_text`.
    """
    field_indices = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in column_mapping]
    )
    file_layouts = measure(
        headers_df.filter("accepted").select(
            "file_name", F.size("names").alias("width"), field_indices.alias("places")
        )
    )
    records_df = lines_df.filter((F.col("line_no") > 0) & (F.col("line_text") != ""))
    fields = F.col("fields")
    parse_error = F.when(fields.isNull(), "broken quoting").when(
        F.size(fields) > F.col("width"), "more fields than the header"
    )
    field_exprs = {
        f"field_{i}": F.get(fields, F.col("places")[i])
        for i in range(len(column_mapping))
    }
    return (
        join_lookup(records_df, file_layouts, ["file_name"], "line_id", "inner")
        .withColumn("fields", split_raw_fields(F.col("line_text")))
        .withColumns(field_exprs)
        .select(
            *_LINE_POSITION_COLUMNS,
            parse_error.alias("defect"),
            F.when(parse_error.isNotNull(), F.col("line_text")).alias("line_text"),
            *[
                F.nullif(unquote(F.col(field)), F.lit("")).alias(column)
                for field, column in zip(
                    field_exprs, column_mapping.values(), strict=True
                )
            ],
        )
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the well-formed records, with their fields as raw string columns."""
    return records_df.filter("defect is null").drop("line_no", "defect", "line_text")


def get_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the malformed records with their source location and parse error."""
    return records_df.filter("defect is not null").select(
        *_LINE_POSITION_COLUMNS, "defect", "line_text"
    )
