"""Text features, the tuned classifier and evaluation metrics."""
