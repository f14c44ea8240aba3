"""End-to-end jobs and analytics. Each public job takes (spark, root, ...) and returns a DataFrame."""
