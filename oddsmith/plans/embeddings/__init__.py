"""Classification and pooling of frozen embeddings."""
