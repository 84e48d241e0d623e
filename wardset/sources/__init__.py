"""Reading raw tables and image files, and saving results."""
