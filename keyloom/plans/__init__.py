"""Jobs: each reads a folder of input tables and returns one DataFrame."""
