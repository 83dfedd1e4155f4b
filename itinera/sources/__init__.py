"""Readers and writers: raw tables, the partitioned event log, staged tables, snapshots and exports."""
