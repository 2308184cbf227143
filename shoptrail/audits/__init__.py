"""Data quality audits for the raw export, rule tables and published reports."""
