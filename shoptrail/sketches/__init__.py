"""Approximate aggregations that use fixed-size, mergeable sketches to avoid large shuffles."""
