"""Models trained on ratings and labelled articles."""
