"""Batch jobs over the tables of a namespace. Each is safe to rerun after an interruption at any point."""
