"""Structured Streaming jobs.

Results include late-arriving data and do not depend on arrival order, batch boundaries or restarts.
"""
