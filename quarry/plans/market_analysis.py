"""Analysis of the trade and quote store: quotes against the trades before them, price bars.

Both jobs cut a symbol's records by time, so a symbol with a large share of all records is spread
over many tasks; what a slice needs from earlier ones is carried into it as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.market import run_end_of_day_load
from quarry.session import checkpoint, new_work_dir
from quarry.sinks.tables import write_replace

DAY_MINUTES = 24 * 60
# Order of events at one time: rows carried from earlier slices, the open end of a quote's window,
# trades, and the quotes themselves, which see the trades of their own moment.
CARRIED, WINDOW_START, TRADE, QUOTE = range(4)

# The same table from a view ``store``.
QUOTE_TRADE_SQL = """
SELECT q.record_id, q.symbol, q.event_time, q.price,
  arg_max(t.price, (t.event_time, t.record_id)) FILTER (WHERE t.event_time <= q.event_time) AS last_trade_price,
  avg(t.price) FILTER (WHERE t.event_time BETWEEN q.event_time - INTERVAL 30 MINUTE AND q.event_time) AS avg_trade_price,
  arg_max(t.price, (t.event_time, t.record_id)) FILTER (WHERE t.event_time < date_trunc('day', q.event_time)) AS prior_close
FROM store q LEFT JOIN store t ON t.symbol = q.symbol AND t.record_type = 'T'
WHERE q.record_type = 'Q'
GROUP BY ALL
"""

PRICE_BARS_SQL = """
WITH trades AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot FROM store WHERE record_type = 'T'),
days AS (SELECT min(slot) AS first, max(slot) AS last FROM trades GROUP BY event_time::DATE),
slots AS (SELECT unnest(generate_series(first, last, INTERVAL 5 MINUTE)) AS slot FROM days),
symbols AS (SELECT symbol, min(slot) AS first FROM trades GROUP BY symbol),
bars AS (
  SELECT symbol, slot, arg_min(price, (event_time, record_id)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (event_time, record_id)) AS close, count(*) AS n
  FROM trades GROUP BY symbol, slot),
grid AS (
  SELECT s.symbol, slots.slot, b.open, b.high, b.low, b.close, coalesce(b.n, 0) AS n_trades,
    last_value(b.close IGNORE NULLS) OVER (PARTITION BY s.symbol ORDER BY slots.slot) AS known
  FROM symbols s JOIN slots ON slots.slot >= s.first LEFT JOIN bars b ON b.symbol = s.symbol AND b.slot = slots.slot)
SELECT symbol, slot AS interval_start, coalesce(open, known) AS open, coalesce(high, known) AS high,
  coalesce(low, known) AS low, known AS close, n_trades
FROM grid
"""


def time_slice(time: Column, minutes: int) -> Column:
    """Number of the slice of ``minutes`` that a time lies in; a day holds a whole number of them."""
    day = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    return day * (DAY_MINUTES // minutes) + F.floor((F.hour(time) * 60 + F.minute(time)) / minutes)


def carried_prices(trades: DataFrame, quotes: DataFrame, minutes: int) -> DataFrame:
    """Per symbol and slice with records: the last trade price before the slice, and the last one
    before its day. Trades are reduced to one per slice first."""
    last = F.when(F.col("is_trade"), F.struct("event_time", "record_id", "price"))
    both = trades.withColumn("is_trade", F.lit(True)).unionByName(quotes.withColumn("is_trade", F.lit(False)))
    slices = both.groupBy("symbol", "slice").agg(F.max(last).alias("last"))
    slices = slices.withColumn("day", F.floor(F.col("slice") / (DAY_MINUTES // minutes)))
    own = Window.partitionBy("symbol")
    before = own.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before_day = own.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    return slices.select(
        "symbol",
        "slice",
        F.max("last").over(before)["price"].alias("carried_price"),
        F.max("last").over(before_day)["price"].alias("prior_close"),
    )


def quotes_with_trades(store: DataFrame, minutes: int = 30) -> DataFrame:
    """Every stored quote with the last trade price of its symbol, the mean price of the trades in
    the ``minutes`` before it, both ends included, and the close of an earlier day.

    Times are those of the events, whenever they arrived; of trades at one time, the larger
    ``record_id`` is the later. Values without such a trade are null. ``minutes`` must divide a day.
    Each slice of ``minutes`` also gets the trades of the slice before, so it holds the whole window
    of its quotes; running totals at both ends of a window give its mean.
    """
    records = store.select("record_type", "symbol", "event_time", "record_id", "price",
                           time_slice(F.col("event_time"), minutes).alias("slice"))
    trades = records.where(F.col("record_type") == "T").drop("record_type")
    quotes = records.where(F.col("record_type") == "Q").drop("record_type")
    window_start = F.col("event_time") - F.expr(f"INTERVAL {minutes} MINUTES")
    steps = F.array(
        F.struct(window_start.alias("time"), F.lit(WINDOW_START).alias("step")),
        F.struct(F.col("event_time").alias("time"), F.lit(QUOTE).alias("step")),
    )
    events = (
        trades.withColumn("slice", F.explode(F.array("slice", F.col("slice") + 1)))
        .select("symbol", "slice", F.col("event_time").alias("time"), F.lit(TRADE).alias("step"), "record_id", "price")
        .unionByName(quotes.withColumn("at", F.explode(steps)).select("symbol", "slice", "at.time", "at.step", "record_id", "price"))
        .unionByName(carried_prices(trades, quotes, minutes).withColumn("step", F.lit(CARRIED)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("symbol", "slice").orderBy("step_order", "time", "step").rowsBetween(Window.unboundedPreceding, 0)
    is_trade = F.col("step") == TRADE
    seen = events.withColumn("step_order", F.col("step") != CARRIED).select(
        "symbol", "slice", "time", "step", "record_id", "price",
        F.sum(F.when(is_trade, F.col("price"))).over(so_far).alias("total"),
        F.count(F.when(is_trade, F.col("price"))).over(so_far).alias("n"),
        F.max(F.when(is_trade, F.struct("time", "record_id", "price"))).over(so_far)["price"].alias("last_price"),
        F.max("carried_price").over(so_far).alias("carried_price"),
        F.max("prior_close").over(so_far).alias("prior_close"),
    ).where(F.col("step").isin(WINDOW_START, QUOTE))

    def at(step: int, name: str) -> Column:
        return F.max(F.when(F.col("step") == step, F.col(name)))

    def inside(name: str) -> Column:
        return at(QUOTE, name) - F.coalesce(at(WINDOW_START, name), F.lit(0))

    return seen.groupBy("symbol", "slice", "record_id").agg(
        at(QUOTE, "time").alias("event_time"),
        at(QUOTE, "price").alias("price"),
        F.coalesce(at(QUOTE, "last_price"), at(QUOTE, "carried_price")).alias("last_trade_price"),
        F.when(inside("n") > 0, inside("total").cast("double") / inside("n")).alias("avg_trade_price"),
        at(QUOTE, "prior_close").alias("prior_close"),
    ).select("record_id", "symbol", "event_time", "price", "last_trade_price", "avg_trade_price", "prior_close")


def market_intervals(trades: DataFrame, minutes: int) -> DataFrame:
    """``interval_start, number, size``: on each day with a trade, the intervals from the first trade
    to the last over all symbols, numbered from 0 over all days, and how many there are."""
    days = trades.groupBy(F.to_date("interval_start").alias("day")).agg(
        F.min("interval_start").alias("first"), F.max("interval_start").alias("last")
    )
    starts = F.sequence("first", "last", F.expr(f"INTERVAL {minutes} MINUTES"))
    # One row a day, so these windows stay small.
    n, earlier = F.size(starts), Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counted = days.select(
        starts.alias("starts"),
        F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias("before"),
        F.sum(n).over(Window.partitionBy()).alias("size"),
    )
    placed = counted.select("before", "size", F.posexplode("starts").alias("at", "interval_start"))
    return placed.select("interval_start", (F.col("before") + F.col("at")).alias("number"), "size")


def price_bars(store: DataFrame, minutes: int = 5) -> DataFrame:
    """Open, high, low and close price and number of trades per symbol and market interval, from
    the symbol's first trade on. An interval without trades has the close before it four times.

    Trades are reduced to bars first. Each bar then stands for the quiet intervals up to the next.
    """
    trades = store.where(F.col("record_type") == "T").withColumn(
        "interval_start", F.window("event_time", f"{minutes} minutes")["start"]
    )
    order = F.struct("event_time", "record_id")
    bars = checkpoint(trades.groupBy("symbol", "interval_start").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("n_trades"),
    ))
    intervals = checkpoint(market_intervals(bars, minutes))
    following = F.lead("number").over(Window.partitionBy("symbol").orderBy("number"))
    numbered = bars.join(intervals, "interval_start").withColumn("next", F.coalesce(following, F.col("size")))
    quiet = F.explode(F.sequence(F.col("number"), F.col("next") - 1))
    filled = numbered.withColumn("bar", F.col("number")).drop("interval_start", "size").withColumn("number", quiet)
    traded = F.col("number") == F.col("bar")
    prices = [F.when(traded, F.col(name)).otherwise(F.col("close")).alias(name) for name in ("open", "high", "low")]
    return filled.join(intervals, "number").select(
        "symbol", "interval_start", *prices, "close", F.when(traded, F.col("n_trades")).otherwise(0).alias("n_trades")
    )


# --------------------------------------------------------------------------- jobs (spark, data_dir)


def run_quotes_with_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store, then write and return the table of quotes against earlier trades."""
    table = quotes_with_trades(run_end_of_day_load(spark, data_dir))
    return write_replace(table, f"{new_work_dir(spark, 'quotes_with_trades')}/quotes")


def run_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store, then return five-minute price bars of every symbol."""
    return price_bars(run_end_of_day_load(spark, data_dir))
