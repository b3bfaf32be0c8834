"""Batch jobs that read warehouse tables, apply operators and write the results back.

Every job is safe to rerun after an interruption: its writes are idempotent, and the write that marks
an item as processed comes last.
"""
