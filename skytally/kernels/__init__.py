"""NumPy helpers that process one bounded-size block of points at a time."""
