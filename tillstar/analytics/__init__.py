"""Market basket analysis, account entity resolution and price history."""
