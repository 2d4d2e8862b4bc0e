"""Column expressions: dates, region names, words, ranks and text similarity."""
