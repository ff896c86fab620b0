"""Column expressions: tokenizing, reading parsers, windows and codecs."""
