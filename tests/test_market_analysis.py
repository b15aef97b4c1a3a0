"""Quotes against trades and price bars, compared with plain SQL over the same store."""

import datetime as dt
import decimal

import duckdb
import pytest

from quarry.plans import market_analysis as M

STORE = "feed_date date, record_type string, record_id long, event_time timestamp_ntz, symbol string, price decimal(12,2)"


def test_empty_store(spark):
    empty = spark.createDataFrame([], STORE)
    assert M.quotes_with_trades(empty).count() == 0
    assert M.price_bars(empty).count() == 0
