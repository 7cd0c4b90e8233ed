"""Feature preparation, random forest and exact decision tree models, and evaluation metrics."""
