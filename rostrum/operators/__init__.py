"""Generic DataFrame operators, parameterised by column name and free of racing-specific logic."""
