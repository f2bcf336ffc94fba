"""The random forest that predicts ADU construction pace, its baselines, and their evaluation."""
