"""Storage for job output and intermediate data."""
