"""Table definitions and refresh logic for the silver views and the gold star schema."""
