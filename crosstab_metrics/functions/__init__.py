"""Column expressions for cells, dates, labels and money."""
