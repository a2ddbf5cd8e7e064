"""Text-corpus operators for language-model training data."""
