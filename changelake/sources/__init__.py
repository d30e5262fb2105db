"""Readers and writers: change tables, snapshots, topic records, warehouse."""
