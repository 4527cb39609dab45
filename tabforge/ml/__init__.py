"""Models: MLlib estimators for the classifier and forecasters, batch network scoring, metrics."""
