"""DataFrame transformations, parameterized by column name and independent of clinical tables."""
