"""Price portal crawl jobs: page extraction, city snapshots and monitoring."""
