"""Reading the raw tables (files or catalog), caller SQL, JDBC reads and writing results."""
