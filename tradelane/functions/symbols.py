"""Symbol handling: the split into exchange and pair, the pair label, and symbol lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbols the feed relay subscribes to.
SUBSCRIBED_SYMBOLS = (
    "AAPL",
    "AMZN",
    "MSFT",
    "BINANCE:ETHUSDT",
    "BINANCE:BTCUSDT",
    "BINANCE:EURUSD",
    "BINANCE:GBPUSD",
)

# Symbols the live price tracker follows.
TRACKED_SYMBOLS = ("AAPL", "AMZN", "MSFT", "GBP", "BINANCE:BTCUSDT", "BINANCE:ETHUSDT")

# Tracked symbols whose repeated prices emit no price change.
SUPPRESS_REPEATS = ("BINANCE:BTCUSDT", "BINANCE:ETHUSDT")

# Label that groups every trade without a pair (bare equity tickers).
NO_PAIR_LABEL = "None"

# The quote-only venue and pair hidden from the dashboards and view 1.
QUOTE_VENUE = "IC MARKETS"
QUOTE_PAIR = "1"


def exchange_of(symbol: Column) -> Column:
    """Text before the first colon, or the whole symbol when it has none."""
    return F.when(symbol.contains(":"), F.substring_index(symbol, ":", 1)).otherwise(symbol)


def pair_of(symbol: Column) -> Column:
    """Text after the first colon, or null when the symbol has no colon."""
    return F.when(
        symbol.contains(":"), F.substring(symbol, F.instr(symbol, ":") + 1, F.lit(1 << 30))
    )


def pair_label(pair: Column) -> Column:
    """The pair the views group by: the pair itself, or 'None' when there is none."""
    return F.coalesce(pair, F.lit(NO_PAIR_LABEL))


def symbol_of(exchange: Column, pair: Column) -> Column:
    """The feed symbol of a master row: its exchange, with a colon and the pair if it has one."""
    suffix = F.when(pair != NO_PAIR_LABEL, F.concat(F.lit(":"), pair))
    return F.concat(exchange, F.coalesce(suffix, F.lit("")))


def in_symbols(symbol: Column, symbols: Iterable[str] | None) -> Column:
    """Exact-text membership; ``None`` means every symbol."""
    if symbols is None:
        return F.lit(True)
    values = list(symbols)
    if not values:
        return F.lit(False)
    return symbol.isin(values)
