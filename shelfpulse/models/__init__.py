"""The three fitted models: review sentiment, expected rating and complaint topics."""
