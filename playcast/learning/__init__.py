"""Statistical models fitted to the listening history."""
