"""DataFrame operators: windowed counts, rankings, visitor counts, detectors and joins."""
