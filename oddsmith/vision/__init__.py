"""Image processing on DataFrames, with training and inference for small neural networks."""
