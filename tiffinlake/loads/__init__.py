"""Idempotent incremental loads, each of which applies one batch of data to warehouse tables."""
