"""Column functions: pure `Column -> Column` building blocks used by the operators and plans."""
