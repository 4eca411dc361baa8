"""Price analytics: candles, histories, returns and correlations."""
