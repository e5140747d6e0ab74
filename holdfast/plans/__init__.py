"""Multi-step batch jobs that combine operators and write their results."""
