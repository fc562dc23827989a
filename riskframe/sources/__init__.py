"""Readers and writers: tables by name, landed CSV files, snapshots and fitted state."""
