"""Models trained on historical occurrences to support dispatch and planning."""
