"""Readers and writers for input tables, stored results, directory trees, listings and JDBC."""
