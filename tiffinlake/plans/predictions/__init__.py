"""Jobs that train and evaluate the models."""
