"""Schema definitions, and readers and writers for all storage formats."""
