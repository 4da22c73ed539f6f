"""Star-schema lookups: resolve a tick column to a dimension key.

Every lookup is a left outer equi-join that adds one key column.  A NULL or
unmatched value keeps its row with a NULL key; strings compare exactly (no
trimming, no case folding).  The dimension side is broadcast only when its
size is bounded: the generated dimensions have fixed sizes, and the
commodity dimension is counted (up to a limit) before it is broadcast, with a
shuffle join beyond that limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.operators.dimensions import GENERATED_SIZES

# Largest dimension broadcast to every task (rows).  The time dimension has
# 86,400 rows; commodity codes number in the hundreds.
MAX_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def assert_unique_key(dim: DataFrame, natural_key: str, table: str) -> None:
    """Fail when a dimension holds a natural-key value twice (it would multiply ticks)."""
    repeated = dim.groupBy(natural_key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(
            f"{table} repeats the natural key {natural_key}={repeated[0][natural_key]!r}"
        )


def lookup(
    ticks: DataFrame,
    dim: DataFrame,
    source_col: str,
    natural_key: str,
    key_col: str,
    alias: str,
    broadcast: bool,
) -> DataFrame:
    """Left-join ``dim`` on ``ticks[source_col] == dim[natural_key]`` and add
    ``dim[key_col]`` as ``alias``."""
    right = dim.select(
        F.col(natural_key).alias("__lookup_nk"), F.col(key_col).alias(alias)
    )
    if broadcast:
        right = F.broadcast(right)
    return ticks.join(right, ticks[source_col] == right["__lookup_nk"], "left").drop(
        "__lookup_nk"
    )


# (tick column, dimension table, natural key, surrogate key, fact column)
LOOKUPS = [
    ("Comm", "Dim_Commodity", "CommodityCode", "Commodity_Key", "CommodityId"),
    ("Mth_Code", "Dim_Month", "MonthCode", "Month_Key", "MonthId"),
    ("Year", "Dim_Year", "Year", "Year_Key", "YearId"),
    ("Trade_Date", "Dim_Date", "Date_Key", "Date_Key", "DateId"),
    ("Log_Time", "Dim_Time", "Time_Key", "Time_Key", "LogTimeId"),
    ("Msg_Code", "Dim_Action", "Action_Key", "Action_Key", "ActionId"),
]


def resolve_keys(ticks: DataFrame, dims: dict[str, DataFrame], check: bool = True) -> DataFrame:
    """Add the six fact keys to ``ticks`` with one lookup per dimension.

    ``dims`` maps table names to DataFrames.  Generated dimensions are
    broadcast (their sizes are fixed); the commodity dimension is broadcast
    when it has at most ``MAX_BROADCAST_ROWS`` rows.  With ``check`` every
    dimension is first verified not to repeat a natural key.
    """
    out = ticks
    for source_col, table, natural_key, key_col, alias in LOOKUPS:
        dim = dims[table]
        if check:
            assert_unique_key(dim, natural_key, table)
        small = table in GENERATED_SIZES or has_at_most(dim, MAX_BROADCAST_ROWS)
        out = lookup(out, dim, source_col, natural_key, key_col, alias, small)
    return out


def lookup_one(
    ticks: DataFrame, dim: DataFrame, source_col: str, check_unique: bool = False
) -> DataFrame:
    """One lookup as a report: one row per distinct (archive, line_no, column)
    with the resolved key."""
    spec = next(s for s in LOOKUPS if s[0] == source_col)
    _, table, natural_key, key_col, alias = spec
    if check_unique:
        assert_unique_key(dim, natural_key, table)
    small = table in GENERATED_SIZES or has_at_most(dim, MAX_BROADCAST_ROWS)
    keys = ticks.select("archive", "line_no", source_col).distinct()
    return lookup(keys, dim, source_col, natural_key, key_col, alias, small).select(
        "archive", "line_no", source_col, F.col(alias).cast(dim.schema[key_col].dataType)
    )
