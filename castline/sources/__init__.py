"""I/O for table directories, transactional databases, delimited text, streaming feeds and scratch storage."""
