"""DataFrame-to-DataFrame operators. See ``jobs`` for entry points that read and write paths."""
