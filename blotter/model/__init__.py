"""The severity classifier, and the arithmetic on it that runs inside tasks."""
