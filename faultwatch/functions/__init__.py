"""Column expressions that define the monitoring rules shared by all jobs."""
