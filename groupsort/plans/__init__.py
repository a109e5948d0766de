"""End-to-end jobs and the queries that run them over a folder of tables."""
