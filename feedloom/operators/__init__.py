"""Generic, feed-independent DataFrame operators."""
