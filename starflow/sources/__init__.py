"""Scans, staging, sinks and catalog operations."""
