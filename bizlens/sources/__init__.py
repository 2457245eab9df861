"""Raw table schemas, readers, stored derived tables and load checks."""
