"""Generic DataFrame operators that take column names and don't depend on the employee schema."""
