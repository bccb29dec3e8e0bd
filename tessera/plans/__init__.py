"""Jobs: read a folder of tables, compose operators, write their outputs."""
