"""The star schema and the reports and analyses built on it."""
