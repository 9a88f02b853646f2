"""Market jobs over hourly bars and trade fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vesper.operators import market as M
from vesper.sources.tables import read_table


def _bars(spark: SparkSession, base: str) -> DataFrame:
    return M.clean_bars(read_table(spark, base, "bars"))


def indicators(spark: SparkSession, base: str) -> DataFrame:
    """SMA 20, Bollinger bands and RSI 14 per symbol and bar."""
    return M.indicators(_bars(spark, base))


def macd(spark: SparkSession, base: str) -> DataFrame:
    """MACD (12, 26) with a 9-bar signal line and crossovers per symbol."""
    return M.macd(_bars(spark, base))


def risk_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Volatility, Sharpe, VaR 95 and CVaR 95 per symbol from bar returns."""
    return M.risk_metrics(_bars(spark, base))


def drawdowns(spark: SparkSession, base: str) -> DataFrame:
    """Recovered drawdowns of close per symbol."""
    return M.drawdowns(_bars(spark, base))


def prediction_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Forecast of each close with an interval that adapts towards holding 95% of closes."""
    return M.prediction_intervals(_bars(spark, base))


def match_lots_fifo(spark: SparkSession, base: str) -> DataFrame:
    """FIFO matching of sells to earlier buys per account and symbol."""
    return M.match_lots_fifo(read_table(spark, base, "fills"))
