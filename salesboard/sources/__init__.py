"""Reading and writing the sources and reports."""
