"""Batch jobs that take input and output paths, write their results and are safe to rerun after an interruption."""
