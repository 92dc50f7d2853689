"""Query plan building blocks that scale to any data size: checkpoints, lookup joins and ranking."""
