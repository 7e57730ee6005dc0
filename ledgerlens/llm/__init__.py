"""Text-corpus operators: cleaning, linking, tokenising and packing of training documents."""
