"""Batch jobs that move data between sources and stores."""
