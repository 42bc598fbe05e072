"""Text, vector and page operators for preparing language-model training data."""
