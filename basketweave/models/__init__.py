"""Models trained on baskets: classifiers, recommenders, segments, item embeddings and topics."""
