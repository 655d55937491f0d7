"""Reading raw extracts and reading/writing stored layer tables."""
