"""Statistical models of illness levels and hospital load."""
