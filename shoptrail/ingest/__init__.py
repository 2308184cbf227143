"""Ingestion of raw deliveries and maintenance of the stored event shards."""
