"""The session fact table and the daily reports."""
