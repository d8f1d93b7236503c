"""Training, scoring, validation and persistence for classifiers and the object detector."""
