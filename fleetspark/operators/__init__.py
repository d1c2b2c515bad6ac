"""DataFrame operators: sequences, segments, statistics, summaries, cells."""
