"""Random sampling and synthetic data. Output is deterministic for a given seed, regardless of partitioning."""
