"""Schema inference for files without a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.rows import compute_once
from tillwright.workspace import materialize

INVALID_CELLS = "unfit_cells"
# Excel's worksheet column limit. Exceeding it indicates that headerless files are being read.
MAX_COLUMNS = 16_384

# Cell types accepted by each column type. A string column accepts all of them.
_COMPATIBLE_TYPES = {
    "boolean": ["boolean"],
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "date": ["date"],
    "timestamp_ntz": ["date", "timestamp_ntz"],
}


class InferredColumn(NamedTuple):
    """A column's header name, inferred type and non-null value count."""

    name: str
    data_type: str
    n_values: int


def cell(cell_type: Column, text: Column) -> Column:
    """Build a struct of a value's narrowest type and castable text for ``build_typed_table``. Null if missing."""
    return F.when(
        text.isNotNull(), F.struct(cell_type.alias("kind"), text.alias("text"))
    )


def unnamed(index: Column) -> Column:
    """Return the placeholder name for a field with no header."""
    return F.format_string("Unnamed: %d", index)


def normalise_column_names(header: Column) -> Column:
    """Fill in blank header names (``Unnamed: 3``) and add a suffix to duplicates (``price.1``)."""

    def normalise_name(name: Column, index: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice(header, 1, index), lambda other: other == name)
        )
        candidate_names = F.transform(
            header, lambda _, i: F.format_string("%s.%d", name, i + 1)
        )
        return (
            F.when(name.isNull() | (name == ""), unnamed(index))
            .when(
                prior_count > 0,
                F.get(F.array_except(candidate_names, header), prior_count - 1),
            )
            .otherwise(name)
        )

    return F.transform(header, normalise_name)


def infer_types(df: DataFrame, min_fit: float = 1.0) -> list[InferredColumn]:
    """Infer the type of every column in any ``header``, ordered by average position. Triggers a Spark job.

    A column is boolean, numeric or temporal if the fraction of such values is at least ``min_fit``,
    and gets the narrowest type compatible with those values. Otherwise it falls back to string.
    """
    cells = df.select("cells", F.posexplode("header").alias("index", "name"))
    cell_type = F.get("cells", F.col("index"))["kind"]

    def meets_threshold(data_type: str) -> Column:
        return (F.count(cell_type) > 0) & (
            F.count_if(cell_type.isin(_COMPATIBLE_TYPES[data_type]))
            >= F.count(cell_type) * min_fit
        )

    def get_narrowest_type(narrow_type: str, wide_type: str) -> Column:
        return F.when(F.bool_or(cell_type == wide_type), wide_type).otherwise(
            narrow_type
        )

    data_type = (
        F.when(meets_threshold("boolean"), "boolean")
        .when(meets_threshold("double"), get_narrowest_type("bigint", "double"))
        .when(
            meets_threshold("timestamp_ntz"),
            get_narrowest_type("date", "timestamp_ntz"),
        )
        .otherwise("string")
    )
    stats_df = cells.groupBy("name").agg(
        data_type, F.count(cell_type), F.avg("index").alias("position")
    )
    columns = (
        stats_df.orderBy("position", "name").drop("position").take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_COLUMNS} different column names."
        )
    return [InferredColumn(*column) for column in columns]


def build_typed_table(
    df: DataFrame, keys: Sequence[str], min_fit: float = 1.0
) -> DataFrame:
    """Convert ``header`` and ``cells`` arrays into a table of ``keys`` plus one typed column per header name.

    Rows with null ``cells`` contribute only their header. By default every value stays in its column,
    so a single ``tbc`` makes an otherwise numeric column a string. Lower ``min_fit`` to tolerate
    invalid values: they are set to null and preserved in the JSON column ``unfit_cells``.
    """
    df = materialize(df.select(*keys, "header", "cells"))
    inferred_columns = infer_types(df, min_fit)
    cell_exprs = {
        f"_cell_{i}": _get_cell_by_header(column.name)
        for i, column in enumerate(inferred_columns)
    }
    df = df.filter(F.isnotnull("cells"))
    df = compute_once(df, **cell_exprs) if cell_exprs else df

    columns = []
    invalid_values = []
    output_names = _resolve_name_collisions(inferred_columns, [*keys, INVALID_CELLS])
    for cell_col, column in zip(cell_exprs, inferred_columns, strict=True):
        name = output_names[column.name]
        data_type = column.data_type
        text = F.col(cell_col)["text"]
        if data_type == "string":
            columns.append(text.alias(name))
        else:
            is_compatible = F.col(cell_col)["kind"].isin(_COMPATIBLE_TYPES[data_type])
            columns.append(F.when(is_compatible, text.try_cast(data_type)).alias(name))
            invalid_values.append(F.when(~is_compatible, text).alias(name))
    if min_fit >= 1:
        return df.select(*keys, *columns)
    invalid_json = F.nullif(
        F.to_json(F.struct(*invalid_values), {"ignoreNullFields": "true"}), F.lit("{}")
    )
    return df.select(*keys, *columns, invalid_json.alias(INVALID_CELLS))


def _resolve_name_collisions(
    columns: Sequence[InferredColumn], reserved: Sequence[str]
) -> dict[str, str]:
    """Append "_" to names that collide under Spark's case-insensitive matching. Columns with more values take priority."""
    output_names = {}
    used_names = {name.lower() for name in reserved}
    for column in sorted(columns, key=lambda column: -column.n_values):
        name = column.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        output_names[column.name] = name
    return output_names


def _get_cell_by_header(name: str) -> Column:
    return F.get("cells", F.array_position("header", name).cast("int") - 1)
