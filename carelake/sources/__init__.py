"""Reading raw extracts and catalog tables; writing tables."""
