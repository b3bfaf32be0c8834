"""Read-only analyses of audit results and the underlying calls."""
