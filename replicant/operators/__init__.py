"""Generic DataFrame -> DataFrame operators, driven by an Entity."""
