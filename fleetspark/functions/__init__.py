"""Column expressions: geometry, time parsing and weather labels."""
