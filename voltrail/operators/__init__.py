"""DataFrame-to-DataFrame transformations. Nothing in this package references a storage path or table."""
