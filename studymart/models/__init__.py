"""Models fitted to the logs: learning curves, forgetting, confidence and exam scores."""
