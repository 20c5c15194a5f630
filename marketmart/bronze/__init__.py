"""Bronze layer: raw source exports stored in a columnar format."""
