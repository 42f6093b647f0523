"""Jobs that prepare text for language-model training: filtering, deduplication, formatting, packing."""
