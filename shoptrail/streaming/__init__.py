"""Structured Streaming jobs that update tables incrementally as files arrive.

The export can deliver events days late and reports must still count them, so no stream uses a
watermark. Results depend only on event time, never on arrival order, batch boundaries or restarts.
"""
