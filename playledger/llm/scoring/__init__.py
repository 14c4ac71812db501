"""N-gram language models and document scoring."""
