"""Built-in column expressions used by the operators."""
