"""Dashboard metrics: growth, trends, comparisons and risk."""
