"""Scan a file inventory for a supply-chain compromise of WordPress plugins."""
