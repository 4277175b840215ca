"""Column expressions of the word rule."""
