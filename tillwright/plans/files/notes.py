"""Queries on revenue notes: manually maintained text files of revenue figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import ratio
from tillwright.operators.rows import (
    cast_decimals_to_double,
    compute_once,
    drop_missing,
)
from tillwright.sources.tables import read_table

# The (?dm) flags make LF the only line terminator, and make ^ and $ match on every line.
_REVENUE_LINE_PATTERN = (
    r"(?dm)^[ \t\r]*+Revenue: *+(-?[0-9]{1,12}(?:\.[0-9]{1,2})?)[ \t\r]*+$"
)
_NON_BLANK_LINE_PATTERN = r"(?dm)^[ \t\r]*+[^\n]"


def select_texts_with_lengths(notes_df: DataFrame) -> DataFrame:
    """Return each note's full raw text with its byte and line counts."""
    content = F.col("content")
    num_newlines = F.octet_length(content) - F.octet_length(
        F.replace(content, F.lit("\n"))
    )
    has_unterminated_line = (content != "") & ~content.endswith("\n")
    return drop_missing(notes_df, ["content"]).select(
        "note_id",
        "content",
        F.octet_length(content).cast("bigint").alias("n_bytes"),
        (num_newlines + has_unterminated_line.cast("bigint")).alias("n_lines"),
    )


def revenue_note_totals(notes_df: DataFrame) -> DataFrame:
    """Sum and average each note's revenue lines (e.g. ``Revenue: 2417``), and count its other non-blank lines.

    Each note is aggregated within its own row, so no shuffle is needed.
    """
    content = F.coalesce("content", F.lit(""))
    figures_df = compute_once(
        notes_df, figures=F.regexp_extract_all(content, F.lit(_REVENUE_LINE_PATTERN), 1)
    )
    zero = F.lit(0).cast("decimal(38,2)")
    total_revenue = F.aggregate(
        "figures", zero, lambda acc, x: acc + x.cast("decimal(14,2)")
    )
    num_figures = F.size("figures").cast("bigint")
    totals_df = figures_df.withColumn("total_revenue", total_revenue).select(
        "note_id",
        num_figures.alias("n_figures"),
        (F.regexp_count(content, F.lit(_NON_BLANK_LINE_PATTERN)) - num_figures).alias(
            "n_other"
        ),
        "total_revenue",
        ratio("total_revenue", num_figures).alias("average_revenue"),
    )
    return cast_decimals_to_double(totals_df)


def scan_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text of every revenue note, from either a packed table or a folder of files."""
    return select_texts_with_lengths(read_table(spark, data_dir, "revenue_notes"))


def revenue_note_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and average of the revenue figures in each note."""
    return revenue_note_totals(read_table(spark, data_dir, "revenue_notes"))
