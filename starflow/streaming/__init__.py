"""Structured Streaming jobs over arriving log files.

Files are taken whole, in modification-time order (the file source's order), with a checkpoint that makes a restart resume at the first
uncommitted file. Outputs are either exactly-once file sinks or folders
named by batch id that a replayed batch overwrites, so no file is ever
applied twice.
"""
