"""End-to-end batch jobs that persist their output and are safe to rerun after a failure."""
