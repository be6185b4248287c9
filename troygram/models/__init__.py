"""Models trained across all series."""
