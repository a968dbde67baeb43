"""Jobs that run the operators over a folder of tables, end to end."""
