"""Input table schemas and readers, and storage for job outputs."""
