"""Column expressions for text, dates, readings, cells and trial fields."""
