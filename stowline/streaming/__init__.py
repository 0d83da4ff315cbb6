"""Structured Streaming jobs for the rent-roll feed and incoming files.

Each job takes a stream and a dedicated store, and returns the running query. Late data is always accepted,
so no job uses a watermark. Stored results do not depend on arrival order, batch size or restarts.
"""
