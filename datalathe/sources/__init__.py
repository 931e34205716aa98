"""Data source readers and writers. Readers use explicit schemas, and writers never overwrite existing data."""
