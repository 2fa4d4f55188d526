"""Reading and writing: JDBC sources, delimited text snapshots, lake tables."""
