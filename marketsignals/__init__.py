"""Spark-native market-signal analytics.

Daily price bars, a wide panel of context quotes and raw news-sentiment API
responses are turned into per-instrument features, regime flags, a calibrated
direction model, sized positions, ledgers and reports. Every operator is a
DataFrame -> DataFrame function keyed by ``(symbol, date)``, so one job covers
any number of instruments and any volume of news.

Subpackages:

* ``sources``   -- reading landed tables (bars, quote panel, news payloads) and
                   writing versioned tables.
* ``functions`` -- column expressions: null-safe arithmetic, rolling frames,
                   sizing rules and report labels.
* ``operators`` -- DataFrame operators: indicators, context alignment,
                   sentiment, regimes, ledgers, metrics, model.
* ``plans``     -- composed jobs that read a data folder and return a result.
* ``streaming`` -- Structured Streaming versions of the sentiment table and the
                   prediction log.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
