"""Statistical models fitted to word counts and vectors."""
