"""Column expressions for text, character sets, HTML, URLs and field-level cleaning rules."""
