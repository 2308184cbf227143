"""Intermediate report datasets, exposed as standalone tables for analysts to query."""
