"""DataFrame -> DataFrame operators keyed by ``(symbol, date)``."""
