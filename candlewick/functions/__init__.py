"""Column expressions: time parsing, calendar, arrays and parameter text."""
