"""Generic DataFrame operations, parameterised by column name and free of retail-specific logic."""
