"""Analysis of ordered event sequences within sessions and visits."""
