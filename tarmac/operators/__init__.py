"""DataFrame -> DataFrame operators of the delay analytics."""
