"""Table reads with declared schemas, versioned table writes and exports."""
