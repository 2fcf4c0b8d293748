"""Column expressions for lenient type parsing, text normalization and scoring."""
