"""Per-image helpers that run inside the tasks of the image operators."""
