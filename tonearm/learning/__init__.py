"""Models trained on event data: recommendations, scoring, segmentation and forecasting."""
