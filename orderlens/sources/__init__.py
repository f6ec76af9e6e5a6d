"""Table loaders, declared schemas, and file readers and writers."""
