"""Statistical models of clicks, cost and audiences."""
