"""The layer jobs: silver curation, the gold star schema and the reports."""
