"""Statistical models trained on the crash tables and used to score them."""
