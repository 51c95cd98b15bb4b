"""Training, experiment tracking and inference for the oil forecast and the risk classifier."""
