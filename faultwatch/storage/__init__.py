"""State persisted between job runs. Nothing in this package overwrites or deletes a file."""
