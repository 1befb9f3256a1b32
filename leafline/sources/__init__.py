"""I/O for input tables, the mirror, stored tables, exports and scratch space."""
