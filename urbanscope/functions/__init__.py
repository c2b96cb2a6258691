"""Column-level building blocks: geodesy, opening hours, categories, text."""
