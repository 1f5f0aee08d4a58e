"""Fit, save, register and load the random forest, the isolation forest and their scaler."""
