"""Data-quality reports that detect issues without modifying the data."""
