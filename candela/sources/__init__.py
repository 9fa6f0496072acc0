"""Readers and writers: landed klines, exchange payloads, stage CSV lines,
signal requests, the watchlist and partitioned table sinks."""
