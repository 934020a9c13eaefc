"""Provider bars delivered as wide tables: a line per date, and a column per field and ticker.

A delivery is CSV text with two header lines.  The one that starts with ``Price`` names each
column's field, the one that starts with ``Ticker`` its ticker.  Lines and columns may come in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.prices import BAR_KEY, PRICE_FIELDS, earliest, type_landings

FIELD_LINE, TICKER_LINE = "Price", "Ticker"
#: A cell is plain, or quoted with inner quotes doubled.
CELL = r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)'


def csv_cells(line: Column) -> Column:
    """The cells of a CSV line, whose first cell must not be blank."""
    cells = F.regexp_extract_all(line, F.lit(CELL), F.lit(1))
    unquoted = lambda c: F.replace(F.substring(c, F.lit(2), F.char_length(c) - 2), F.lit('""'), F.lit('"'))
    return F.transform(cells, lambda c: F.when(c.startswith('"'), unquoted(c)).otherwise(c))


def wide_to_landings(lines: DataFrame) -> DataFrame:
    """One row per (run_id, ticker, date) with a filled cell, its five values as DOUBLE.

    ``lines`` has run_id and value, the text of one line.  Each line meets its delivery's header once.  The
    five cells of a bar lie in one line, so they are put together before anything is shuffled by ticker.
    """
    split = lines.select("run_id", csv_cells(F.col("value")).alias("cells")).withColumn("kind", F.col("cells")[0])
    is_header = F.col("kind").isin(FIELD_LINE, TICKER_LINE)
    headers = split.where(is_header).groupBy("run_id").agg(
        *(F.first(F.when(F.col("kind") == kind, F.col("cells")), ignorenulls=True).alias(name) for kind, name in ((FIELD_LINE, "fields"), (TICKER_LINE, "tickers")))
    )
    cells = (
        split.where(~is_header)
        .join(headers, "run_id")
        .select("run_id", F.col("kind").cast("date").alias("date"), F.explode(F.arrays_zip("fields", "tickers", "cells")).alias("cell"))
        .where("cell.cells != '' and cell.fields != 'Price'")
    )
    values = [F.max(F.when(F.lower("cell.fields") == c, F.col("cell.cells").cast("double"))).alias(c) for c in PRICE_FIELDS]
    return cells.groupBy("run_id", F.col("cell.tickers").alias("ticker"), "date").agg(*values)


def typed_wide_bars(lines: DataFrame) -> DataFrame:
    """Delivered bars as they are stored, with the reason for those that cannot be."""
    bars = wide_to_landings(lines).withColumns({"landing_id": F.lit(None).cast("long"), "fetched_at": F.lit(None).cast("timestamp")})
    return type_landings(bars)


def first_deliveries(typed: DataFrame) -> DataFrame:
    """The bar of the lowest run for each (ticker, date), among those that can be stored."""
    return earliest(typed.where("reject_reason is null"), BAR_KEY, ("run_id",))
