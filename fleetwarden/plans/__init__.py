"""Restartable batch jobs that connect operators to stored tables."""
