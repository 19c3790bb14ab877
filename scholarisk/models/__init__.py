"""Dropout models: training-set preparation, candidate classifiers, evaluation."""
