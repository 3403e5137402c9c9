"""Input table sources and storage for job outputs."""
