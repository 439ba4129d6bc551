"""Structured Streaming jobs that load the warehouse incrementally.

Each job takes a streaming DataFrame and a warehouse and returns the running query. Late rows are
never dropped, so no job uses a watermark. Jobs persist their state in warehouse tables.
"""
