"""Models trained on the logs and feeds: failure prediction, error clustering and worker anomaly detection."""
