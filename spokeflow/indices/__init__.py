"""The daily indices that serve the map, and the batch jobs that maintain stored tables."""
