"""Models trained on engagement events and evaluated on held-out data."""
