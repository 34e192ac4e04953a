"""Read CSV files into a DataFrame of raw records in parallel, tolerating malformed quoting.

In multiline mode, Spark's CSV reader processes each file in a single task, and an unclosed quote
consumes the records that follow it. This module reads files as lines instead. Lines are merged
only when one ends inside a quoted field and a later one closes that field with valid quoting. Every
other line remains a separate record, which the parser then loads or reports as malformed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.csv_text import has_valid_quoting
from cohortlab.operators.combining import join_lookup, union_by_name
from cohortlab.operators.ordering import running_totals, with_position
from cohortlab.sources import files
from cohortlab.sources.tables import require_path
from cohortlab.workspace import Sized, materialise, measure

_SUFFIXES = (".csv", ".csv.gz", ".CSV")
_CSV_GLOB = "*{" + ",".join(_SUFFIXES) + "}"
_FILE_KEY = ["file_name"]


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file, a CSV glob or a folder containing CSV files."""
    return path.lower().endswith(_SUFFIXES) or files.exists(
        spark, f"{path}/{_CSV_GLOB}"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's `file_name`, `line_text` and starting `line_no` (0 for the header).

    `line_id` numbers lines across all files in name order, starting after the first file's header.
    """
    require_path(spark, path)
    glob = path if path.lower().endswith(_SUFFIXES) else f"{path}/{_CSV_GLOB}"
    lines_df = _read_numbered_lines(spark, glob)
    tagged_df = join_lookup(
        lines_df, _find_multiline_records(lines_df), ["line_id"], spread_by="line_id"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    multiline_df = (
        tagged_df.filter("first_id IS NOT NULL")
        .groupBy(F.col("first_id").alias("line_id"), "file_name")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["line_text"], "\n").alias("line_text"),
        )
    )
    records_df = (
        tagged_df.filter("first_id IS NULL").drop("first_id").unionByName(multiline_df)
    )
    return records_df.withColumn("line_text", F.rtrim("line_text", F.lit("\r")))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number lines using the line counts of preceding blocks, to avoid shuffling text."""
    lines_df = materialise(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.make_valid_utf8("value").alias("line_text"),
        )
    )
    block_key = ["file_name", "block"]
    block_counts = measure(
        lines_df.groupBy(*block_key).agg(
            F.min("serial").alias("base"), F.count("*").alias("n")
        )
    )
    file_offsets_df = running_totals(
        block_counts, _FILE_KEY, ["block"], ["n"]
    ).selectExpr(*block_counts.rows.columns, "n_before AS in_file")
    global_offsets = measure(
        running_totals(block_counts.bounding(file_offsets_df), [], block_key, ["n"])
    )
    return join_lookup(
        lines_df, global_offsets, block_key, spread_by="serial"
    ).selectExpr(
        "serial - base + n_before - 1 AS line_id",
        "file_name",
        "serial - base + in_file AS line_no",
        "line_text",
    )


def _find_multiline_records(lines_df: DataFrame) -> Sized:
    """Map each `line_id` in a multiline record to `first_id`, the ID of the record's first line."""
    text, quote = F.col("line_text"), F.lit('"')
    unbalanced = measure(
        lines_df.filter(F.regexp_count(text, quote) % 2 == 1).select(
            "file_name",
            "line_id",
            has_valid_quoting(F.concat(text, quote)).alias("opens"),
            has_valid_quoting(F.concat(quote, F.rtrim(text, F.lit("\r")))).alias(
                "closes"
            ),
        )
    )
    # A line that is invalid inside a quoted field stops unmatched quotes from pairing across it.
    separators_df = lines_df.filter(
        (F.regexp_count(text, quote) % 2 == 0)
        & ~has_valid_quoting(F.concat(quote, text, quote))
    ).select("file_name", "line_id")
    boundaries = (
        measure(union_by_name(unbalanced.rows, separators_df))
        if unbalanced.n_rows > 1
        else unbalanced
    )
    indexed_df = materialise(with_position(boundaries, _FILE_KEY, ["line_id"], "turn"))
    opening_df = indexed_df.filter("opens").selectExpr(
        *_FILE_KEY, "turn", "line_id AS first_id"
    )
    closing_df = indexed_df.filter("closes").selectExpr(
        *_FILE_KEY, "turn - 1 AS turn", "line_id AS last_id"
    )
    pairs_df = opening_df.join(closing_df, ["file_name", "turn"])
    # A line such as `a,"` can either close or open a field, so candidate pairs may overlap.
    # In each chain of overlapping pairs, keep every other pair, starting with the first.
    chains_df = with_position(
        measure(pairs_df), _FILE_KEY, ["turn"], "place"
    ).withColumn("chain", F.col("turn") - F.col("place"))
    ranked_pairs_df = with_position(
        measure(chains_df), [*_FILE_KEY, "chain"], ["turn"], "link"
    )
    valid_pairs_df = ranked_pairs_df.filter("link % 2 = 0")
    return measure(
        valid_pairs_df.selectExpr(
            "explode(sequence(first_id, last_id)) AS line_id", "first_id"
        )
    )
