"""Feature preprocessing, anomaly detectors and classifiers."""
