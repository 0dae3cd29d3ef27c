"""Reading and writing: the data catalog, file formats, reports and intermediate results."""
