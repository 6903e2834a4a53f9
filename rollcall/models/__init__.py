"""Models for batch training and inference on whole tables."""
