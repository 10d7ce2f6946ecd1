"""Small per-file helpers that run on executors."""
