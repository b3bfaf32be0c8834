"""Machine learning models trained on calls and verdicts."""
