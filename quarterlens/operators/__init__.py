"""DataFrame transformations implemented with built-in Spark expressions."""
