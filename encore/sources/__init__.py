"""Reading raw inputs and reading/writing stored tables."""
