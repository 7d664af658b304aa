"""Document tokenization, token storage, token counting and sequence packing."""
