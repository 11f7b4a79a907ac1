"""Column functions: JSON parsing and typing, object edits and rules, date and string formatting."""
