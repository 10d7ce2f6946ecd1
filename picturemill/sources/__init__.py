"""I/O for input tables, file folders, stored results, image pixels and web resources."""
