"""Multi-step jobs that write tables, models and metrics."""
