"""Customer modelling jobs: segmentation, lookalike matching and prediction."""
