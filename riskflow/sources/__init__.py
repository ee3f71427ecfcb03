"""Raw schemas, table readers and writers."""
