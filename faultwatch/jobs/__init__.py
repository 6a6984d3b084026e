"""Batch jobs that read sources, apply operators and write results. All are safe to rerun."""
