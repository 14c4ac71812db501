"""Models trained on play data: clustering, prediction, recommendation and track graph analysis."""
