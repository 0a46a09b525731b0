"""Column expressions: tokenising, stop words, bigrams and value parsing."""
