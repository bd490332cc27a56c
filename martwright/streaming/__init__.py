"""Incremental updates to warehouse tables with Structured Streaming.

Each micro-batch runs as one warehouse job, recorded under its batch id. A batch that Spark replays after a restart
is therefore applied exactly once. No watermark is needed, and late rows are never dropped.
"""
