"""Models trained on the logs for capacity planning and anomaly detection."""
