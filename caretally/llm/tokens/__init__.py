"""Token counting and sequence packing for training."""
