"""Multi-step batch jobs that write tables. Every job is safe to rerun."""
