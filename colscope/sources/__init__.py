"""Reading and writing: table discovery, the profile history, findings files, JDBC."""
