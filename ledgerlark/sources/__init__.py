"""Table specs, typed scans and stream readers, and the versioned table store."""
