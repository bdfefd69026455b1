"""Sales reports kept current while sales arrive as a stream."""
