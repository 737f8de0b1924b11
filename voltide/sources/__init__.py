"""Readers of landed tables, vendor reshaping and table sinks."""
