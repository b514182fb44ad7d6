"""Column-to-Column helpers: JSON typing, city-local time and text rendering."""
