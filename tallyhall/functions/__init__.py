"""Column functions: quantity parsing, day keys and spines, match status and percentages."""
