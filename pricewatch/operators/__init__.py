"""DataFrame operators shared across jobs: merges, ordered scans, joins and graph algorithms."""
