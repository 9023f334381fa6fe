"""Read-only reports over the raw input and the store."""
