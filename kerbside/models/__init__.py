"""Model training and prediction on location reports and summaries."""
