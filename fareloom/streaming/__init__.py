"""Structured Streaming jobs that keep warehouse tables current between daily loads.

Events can arrive days late and all must be processed, so no job drops late data. Results are
independent of micro-batch boundaries and restarts. Only the hourly takings job depends on arrival
order.
"""
