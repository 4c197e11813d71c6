"""Column helpers shared by every query: current rows, buckets, ranges and ranks."""
