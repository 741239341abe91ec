"""Readers and writers: the paginated source, the landing area, manifests, versioned tables and reports."""
