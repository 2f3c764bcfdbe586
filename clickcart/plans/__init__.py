"""Composed plans: the model graph over one set of tables, and the jobs built on it."""
