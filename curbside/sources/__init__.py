"""Readers: landed feeds, the paged API, the CSV export and the lake catalog."""
