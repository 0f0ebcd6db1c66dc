"""Generic DataFrame operators, parameterized by table and column, with no film-specific logic."""
