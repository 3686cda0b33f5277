"""Column expressions: time parsing, money arithmetic, fraud features, random draws."""
