"""End-to-end compositions of the operators, and jobs over a folder of tables."""
