"""Sources: stored raw tables and landed CSV files."""
