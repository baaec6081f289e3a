"""End-to-end jobs and the catalogue of queries over the delivered tables."""
