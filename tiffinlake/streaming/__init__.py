"""Structured Streaming queries that incrementally update warehouse tables as files arrive.

Each `start_*` function takes streaming DataFrames of raw feeds (see `sources.feeds.stream_feed`) and returns
the running query. With `trigger_interval`, the query polls at that interval; otherwise it processes all
available data and stops. Restarting a query on the same warehouse resumes from its checkpoint.
"""
