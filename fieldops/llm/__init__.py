"""Text preprocessing for LLM training: filtering, deduplication, mixing, tokenization and packing."""
