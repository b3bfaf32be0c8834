"""DataFrame transformations for each step of the audit pipeline."""
