"""Adapters that run your own evaluators, speech recognisers and entity models on Spark."""
