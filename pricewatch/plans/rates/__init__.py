"""Exchange rates: extraction from fetched responses, versioned history and reporting."""
