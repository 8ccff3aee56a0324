"""String cleaning for ingested text: missing-value markers, name normalisation and folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, as_column

# Strings that spreadsheets and exports use to represent missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_READABLE_NAME_LENGTH = 40


def marker_to_null(text: ColumnOrName) -> Column:
    """Replace exact matches of a missing-value marker with null, leaving other strings unchanged."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_MARKERS), text)


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing line break, matches a regex."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def to_single_line(text: ColumnOrName) -> Column:
    """Replace each CR or LF with a space."""
    return F.translate(as_column(text), "\r\n", "  ")


def normalize_name(name: ColumnOrName) -> Column:
    """Normalise a name to lowercase NFKC, then collapse and trim whitespace.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF on Arrow batches. Apply
    this to distinct names rather than to every sales line.
    """
    normalize_udf = F.pandas_udf(
        lambda names: names.str.normalize("NFKC").str.lower(), "string"
    )
    return F.trim(F.regexp_replace(normalize_udf(as_column(name)), r"[ \t\r\n]+", " "))


def safe_folder_name(name: ColumnOrName) -> Column:
    """Build a safe folder name from any string: an ASCII slug followed by a hash of the full string.

    The hash prevents collisions between names that differ only in case, padding or accents, which
    some file systems treat as equal. It also gives empty and very long names a valid folder name.
    """
    name = as_column(name)
    slug = F.btrim(F.regexp_replace(name, "[^A-Za-z0-9]+", "-"), F.lit("-"))
    return F.concat(F.left(slug, F.lit(_READABLE_NAME_LENGTH)), F.lit("-"), F.md5(name))
