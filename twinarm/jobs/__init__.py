"""Multi-step batch jobs that save their results."""
