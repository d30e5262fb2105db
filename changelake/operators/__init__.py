"""DataFrame-to-DataFrame operators over change rows, snapshots and gold."""
