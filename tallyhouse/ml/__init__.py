"""Machine learning models. Each is trained on data before a cutoff, saved, and evaluated on later data."""
